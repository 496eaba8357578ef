import os
import tempfile

import pytest

from mealgrid.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mealgrid-test-")
    spark = build_session("local[*]", 8, extra={"spark.checkpoint.dir": f"{scratch}/shared"})
    spark.sparkContext.setCheckpointDir(f"{scratch}/shared")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def skewed_dir(data_dir):
    """sf0.01 with hot groups: one line replayed 150,000 times (most line rows are
    copies of it) and user 1 placing about 80% of all orders."""
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from mealgrid.schema import FEED_TABLES

    src = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="mealgrid-skewed-")
    for name in FEED_TABLES:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    lines = pq.read_table(os.path.join(src, "orders_composition.parquet"))
    copies = pa.concat_tables([lines.slice(0, 1)] * 150_000)
    pq.write_table(pa.concat_tables([lines, copies]), os.path.join(out, "orders_composition.parquet"))
    orders = pq.read_table(os.path.join(src, "delivery_orders.parquet"))
    user = pa.array([1 if i % 5 else u for i, u in zip(orders.column("id").to_pylist(),
                                                         orders.column("user_id").to_pylist())],
                    pa.int64())
    orders = orders.set_column(orders.schema.get_field_index("user_id"), "user_id", user)
    pq.write_table(orders, os.path.join(out, "delivery_orders.parquet"))
    return out
