"""Distributed generator of marketplace test data.

Each table is one Spark job that starts from ``spark.range`` or from its
parent tables and uses column expressions only.  Every random value is a draw
from (seed, column, row key) (see ``mealgrid.functions.draws``), so the output
is the same at any partitioning.  Dense ids come from ``assign_ids``; uniform
foreign keys join a drawn ordinal to the parent's dense ordinal; distinct
per-group samples walk the pool with a stride coprime to its size.  No step
collects keys to the driver or gathers a table into one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.draws import between, digits, draw, luhn_check_digit, pick, rating, uniform
from mealgrid.operators.maintenance import assign_ids, reset_store
from mealgrid.schema import SCHEMAS
from mealgrid.session import new_run_dir
from mealgrid.sources.catalog import builtin_templates
from mealgrid.sources.store import TableStore
from mealgrid.sources.tables import Tables

# Word lists for names and addresses (our own).
FIRST_NAMES = ["Alina", "Boris", "Chloe", "Dmitri", "Elena", "Farid", "Greta", "Hugo", "Irina",
               "Jonas", "Kira", "Leon", "Mira", "Nikolai", "Olga", "Pavel", "Rosa", "Samir",
               "Tanya", "Viktor"]
SURNAMES = ["Abbott", "Belova", "Carter", "Danilov", "Evans", "Fomina", "Garcia", "Hayes",
            "Ivanova", "Jensen", "Kuznetsov", "Lopez", "Morozova", "Novak", "Orlov", "Petrova",
            "Quinn", "Romanov", "Sokolova", "Turner"]
STREETS = ["Birch", "Harbour", "Linden", "Maple", "Mill", "Orchard", "Quayside", "River",
           "Station", "Willow"]
STREET_KINDS = ["Street", "Avenue", "Lane", "Road", "Prospect"]
CITIES = ["Northbay", "Eastfield", "Old Quarry", "Riverlight", "Westmoor"]
BRAND_WORDS = ["Golden", "Crispy", "Smoky", "Fresh", "Urban", "Little", "Royal", "Spiced"]
BRAND_KINDS = ["Kitchen", "Diner", "Market", "Pantry", "Grill", "Deli"]
FILLER = ["seasonal", "weekend", "family", "lunch", "welcome", "loyalty", "flash", "holiday"]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]

# Primes for the coprime strides of sample_distinct_per_group.
STRIDE_PRIMES = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71,
                 73, 79, 83, 89, 97]


@dataclass(frozen=True)
class GenConfig:
    scale: int = 1000
    seed: int = 42
    as_of: dt.date = dt.date(2024, 12, 31)
    # Per-table id offsets: new ids start above them (a store's high-water marks).
    id_offsets: tuple[tuple[str, int], ...] = ()

    def offset(self, table: str) -> int:
        return dict(self.id_offsets).get(table, 0)


def _conform(df: DataFrame, table: str, schema=None) -> DataFrame:
    schema = schema or SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def _dense(df: DataFrame, order_by: list[str], start: int = 0) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` in ``order_by`` order."""
    return assign_ids(df, order_by, start)


def _ordinals(parent: DataFrame) -> tuple[DataFrame, Column]:
    """Dense 0-based ordinal of each parent id, and their count as a scalar subquery."""
    ids = parent.select("id").distinct()
    numbered = assign_ids(ids.select(F.col("id").alias("pid")), ["pid"], -1)
    numbered = numbered.select(F.col("id").alias("_ord"), F.col("pid").alias("parent_id"))
    return numbered, numbered.agg(F.count("*")).scalar()


def sample_foreign_key(child: DataFrame, parent: DataFrame, seed: int, name: str,
                       key: str = "id") -> DataFrame:
    """Each child row with ``parent_id``, a parent id drawn uniformly with replacement.

    Without parents the child rows stay, with a null ``parent_id``.

    The draw picks an ordinal in ``[0, n)``; joining it to the parent's dense
    ordinals is an equi-join on a uniform key, so it shuffles evenly.
    """
    numbered, count = _ordinals(parent)
    drawn = child.withColumn("_n", count).withColumn(
        "_ord", F.when(F.col("_n") > 0, F.pmod(draw(seed, name, key), F.col("_n"))))
    return drawn.join(numbered, "_ord", "left").drop("_ord", "_n")


def sample_distinct_per_group(groups: DataFrame, pool: DataFrame, k, seed: int, name: str,
                              group_key: str = "id") -> DataFrame:
    """``min(k, n)`` distinct pool ids per group, as (group, slot, pool_id).

    ``k`` is an int or a per-group column.  Slot ``i`` takes ordinal
    ``(start + i * stride) mod n``; the stride is a prime that does not divide
    ``n``, hence coprime to it, so the first ``n`` slots are all different.  It
    always ends, even when ``k`` exceeds the pool.
    """
    numbered, count = _ordinals(pool)
    k_col = k if isinstance(k, F.Column) else F.lit(int(k))
    primes = F.array(*[F.lit(p) for p in STRIDE_PRIMES])
    coprime = F.filter(primes, lambda p: F.pmod(F.col("_n"), p) != 0)
    g = (groups.withColumn("_n", count).where(F.col("_n") > 0)
         .withColumn("_k", F.least(k_col, F.col("_n")))
         .withColumn("_start", F.pmod(draw(seed, name + ":start", group_key), F.col("_n")))
         .withColumn("_stride", F.coalesce(F.element_at(
             coprime, (F.pmod(draw(seed, name + ":stride", group_key),
                              F.greatest(F.size(coprime), F.lit(1))) + 1).cast("int")),
             F.lit(1)) % F.col("_n")))
    g = g.withColumn("_stride", F.when(F.col("_stride") == 0, 1).otherwise(F.col("_stride")))
    slots = F.when(F.col("_k") > 0, F.sequence(F.lit(0), (F.col("_k") - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    exploded = g.select("*", F.explode(slots).alias("slot"))
    picked = exploded.withColumn(
        "_ord", F.pmod(F.col("_start") + F.col("slot") * F.col("_stride"), F.col("_n")))
    return (picked.join(numbered, "_ord")
            .select(F.col(group_key).alias("group_id"), "slot",
                    F.col("parent_id").alias("pool_id")))


def assign_cohorts(suppliers: DataFrame, seed: int = 42, n: int = 3) -> DataFrame:
    """Stable split of suppliers: 0 sells dishes and groceries, 1 dishes only, 2 groceries only."""
    return suppliers.select("id", F.pmod(draw(seed, "cohort", "id"), F.lit(n)).cast("int")
                            .alias("cohort"))


# ------------------------------------------------------------------ people
def generate_users(spark: SparkSession, cfg: GenConfig, schema=None) -> DataFrame:
    s = cfg.seed
    o = cfg.offset("users")
    base = spark.range(o + 1, o + 50 * cfg.scale + 1)
    name = pick(s, "name", FIRST_NAMES, "id")
    surname = pick(s, "surname", SURNAMES, "id")
    email = F.concat(F.lower(name), F.lit("."), F.lower(surname), F.lit("."), F.col("id"),
                     F.lit("@"), pick(s, "domain", EMAIL_DOMAINS, "id"))
    password = F.concat(F.lit("pw-"), digits(s, "password", 12, "id"))
    return _conform(base.select("id", name.alias("name"), surname.alias("surname"),
                                email.alias("email"),
                                F.concat(F.lit("+7"), digits(s, "phone", 10, "id")).alias("phone"),
                                F.sha2(password, 256).alias("password_hash")), "users", schema)


def generate_user_cards(users: DataFrame, cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    per_user = users.select(F.col("id").alias("user_id")).select(
        "user_id", F.explode(F.sequence(F.lit(1), between(s, "cards", 1, 4, "user_id").cast("int")))
        .alias("slot"))
    visa = draw(s, "brand", "user_id", "slot") % 2 == 0
    body = F.when(visa, F.concat(F.lit("4"), digits(s, "card", 14, "user_id", "slot"))).otherwise(
        F.concat(F.lit("5"), between(s, "mc", 1, 5, "user_id", "slot").cast("string"),
                 digits(s, "card", 13, "user_id", "slot")))
    cards = per_user.withColumn("body", body).withColumn(
        "number", F.concat("body", luhn_check_digit(F.col("body"), 15)))
    return _conform(_dense(cards.select("user_id", "slot", "number"), ["user_id", "slot"],
                           cfg.offset("user_cards")),
                    "user_cards")


def _address(s: int, *keys) -> F.Column:
    return F.concat(between(s, "house", 1, 299, *keys).cast("string"), F.lit(" "),
                    pick(s, "street", STREETS, *keys), F.lit(" "),
                    pick(s, "street_kind", STREET_KINDS, *keys), F.lit(", "),
                    pick(s, "city", CITIES, *keys), F.lit(", apt "),
                    between(s, "apt", 1, 400, *keys).cast("string"))


def generate_user_addresses(users: DataFrame, cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    rows = users.select(F.col("id").alias("user_id")).select(
        "user_id", F.explode(F.sequence(F.lit(1), between(s, "addresses", 1, 9, "user_id").cast("int")))
        .alias("slot"))
    rows = rows.withColumn("address", _address(s, "user_id", "slot"))
    return _conform(_dense(rows.select("user_id", "slot", "address"), ["user_id", "slot"],
                           cfg.offset("user_addresses")),
                    "user_addresses")


def generate_couriers(spark: SparkSession, cfg: GenConfig, schema=None) -> DataFrame:
    s = cfg.seed
    o = cfg.offset("couriers")
    base = spark.range(o + 1, o + cfg.scale + 1)
    return _conform(base.select(
        "id", F.concat(pick(s, "courier_name", FIRST_NAMES, "id"), F.lit(" "),
                       pick(s, "courier_surname", SURNAMES, "id")).alias("name"),
        F.concat(F.lit("+7"), digits(s, "courier_phone", 10, "id")).alias("phone"),
        rating(s, "courier_rating", "id").alias("rating")), "couriers", schema)


def _recent_time(s: int, name: str, as_of: dt.date, *keys) -> F.Column:
    """A time within the 365 days before midnight of ``as_of``."""
    end = dt.datetime(as_of.year, as_of.month, as_of.day)
    seconds = between(s, name, 1, 365 * 86400, *keys)
    return (F.lit(end).cast("timestamp_ntz")
            - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def generate_payments(spark: SparkSession, cards: DataFrame, cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    o = cfg.offset("payments")
    base = spark.range(o + 1, o + 300 * cfg.scale + 1)
    kind = between(s, "method", 0, 6, "id")
    method = F.when(kind == 0, "cash").when(kind == 1, "card").otherwise("online")
    pays = base.select("id", method.alias("method"),
                       _recent_time(s, "payment_time", cfg.as_of, "id").alias("timestamp"))
    online = sample_foreign_key(pays.where(F.col("method") == "online"), cards, s, "payment_card")
    online = online.withColumnRenamed("parent_id", "card_id")
    others = pays.where(F.col("method") != "online").withColumn("card_id", F.lit(None).cast("long"))
    both = online.unionByName(others)
    status = F.when((F.col("method") == "online") & (uniform(s, "failed", "id") < 0.05),
                    "failed").otherwise("successful")
    return _conform(both.withColumn("status", status), "payments")


def generate_orders(users: DataFrame, couriers: DataFrame, payments: DataFrame,
                    cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    pays = payments.select(F.col("id").alias("payment_id"))
    numbered = assign_ids(pays, ["payment_id"], cfg.offset("delivery_orders"))
    with_user = sample_foreign_key(numbered, users, s, "order_user").withColumnRenamed(
        "parent_id", "user_id")
    with_courier = sample_foreign_key(with_user, couriers, s, "order_courier").withColumnRenamed(
        "parent_id", "courier_id")
    code = between(s, "order_status", 0, 99, "id")
    status = F.when(code == 0, "canceled").when(code <= 2, "in_progress").otherwise("delivered")
    return _conform(with_courier.select(
        "id", "user_id", _recent_time(s, "order_time", cfg.as_of, "id").alias("timestamp"),
        _address(s, "id", F.lit("source")).alias("source_address"),
        _address(s, "id", F.lit("target")).alias("target_address"),
        "courier_id", status.alias("status"), "payment_id",
        F.lit(None).cast("long").alias("discount_id")), "delivery_orders")


# ------------------------------------------------------------------ menu
def generate_suppliers(spark: SparkSession, cfg: GenConfig, schema=None) -> DataFrame:
    s = cfg.seed
    o = cfg.offset("suppliers")
    base = spark.range(o + 1, o + max(5, cfg.scale // 10) + 1)
    name = F.concat(pick(s, "brand", BRAND_WORDS, "id"), F.lit(" "),
                    pick(s, "brand_street", STREETS, "id"), F.lit(" "),
                    pick(s, "brand_kind", BRAND_KINDS, "id"), F.lit(" No."), F.col("id"))
    return _conform(base.select(
        "id", name.alias("name"),
        (between(s, "opens", 0, 15, "id") * 1800).alias("work_time_start"),
        (43200 + between(s, "closes", 0, 15, "id") * 1800).alias("work_time_end"),
        rating(s, "supplier_rating", "id").alias("rating"),
        _address(s, "id", F.lit("supplier")).alias("address")), "suppliers", schema)


def _templates(templates: DataFrame, kind: str) -> DataFrame:
    """Templates of one kind with an ``id`` (position in name order) for sampling."""
    chosen = templates.where(F.col("kind") == kind)
    return assign_ids(chosen.drop("kind"), ["name"], 0)


def _menu_items(suppliers: DataFrame, templates: DataFrame, kind: str, cohorts: tuple[int, ...],
                cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    sellers = (assign_cohorts(suppliers, s).where(F.col("cohort").isin(list(cohorts)))
               .select("id"))
    tpl = _templates(templates, kind)
    picks = sample_distinct_per_group(sellers, tpl, between(s, f"{kind}_count", 3, 9, "id"), s,
                                      f"{kind}_pick")
    items = picks.join(tpl.withColumnRenamed("id", "pool_id"), "pool_id").select(
        F.col("group_id").alias("supplier_id"), "slot", "name", "ingredients", "allergens",
        "weight", "calories")
    items = items.select(
        "*", (100 + between(s, f"{kind}_cost", 0, 989, "supplier_id", "slot") * 10).alias("cost"),
        rating(s, f"{kind}_rating", "supplier_id", "slot").alias("rating"))
    return _dense(items, ["supplier_id", "slot"],
                  cfg.offset("dishes" if kind == "dish" else "commodities"))


def generate_dishes(suppliers: DataFrame, templates: DataFrame, cfg: GenConfig) -> DataFrame:
    items = _menu_items(suppliers, templates, "dish", (0, 1), cfg)
    return _conform(items.select(
        "id", "supplier_id", "name", "cost", F.lit(None).cast("binary").alias("image"),
        F.array_join("ingredients", ", ").alias("ingredients"), "weight", "calories",
        F.array_join(F.coalesce("allergens", F.array().cast("array<string>")), ", ")
        .alias("allergens"), "rating"), "dishes")


def generate_commodities(suppliers: DataFrame, templates: DataFrame, cfg: GenConfig) -> DataFrame:
    items = _menu_items(suppliers, templates, "commodity", (0, 2), cfg)
    return _conform(items.select(
        "id", "supplier_id", "name", "cost", F.lit(None).cast("binary").alias("image"),
        F.array_join("ingredients", ", ").alias("ingredients"), "weight", "rating"),
        "commodities")


def generate_order_lines(orders: DataFrame, dishes: DataFrame, commodities: DataFrame,
                         cfg: GenConfig) -> DataFrame:
    """1-9 lines per order; the first 0..n are dishes, the rest commodities.

    Where one of the two tables is empty every line names an item of the other; without
    any items there are no lines.
    """
    s = cfg.seed
    counts = orders.select(F.col("id").alias("order_id")).select(
        "order_id", between(s, "lines", 1, 9, "order_id").alias("n"))
    counts = counts.withColumn("m", F.lit(0) if dishes.isEmpty() else F.col("n") if commodities.isEmpty()
                               else between(s, "dish_lines", F.lit(0), F.col("n"), "order_id"))
    if dishes.isEmpty() and commodities.isEmpty():
        counts = counts.limit(0)
    slots = counts.select("order_id", "m", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("slot"))
    slots = slots.withColumn("line_key", F.concat_ws(":", "order_id", "slot"))
    dish_slots = sample_foreign_key(slots.where(F.col("slot") <= F.col("m")), dishes, s,
                                    "line_dish", "line_key").select(
        "order_id", "slot", F.col("parent_id").alias("dish_id"),
        F.lit(None).cast("long").alias("commodity_id"))
    good_slots = sample_foreign_key(slots.where(F.col("slot") > F.col("m")), commodities, s,
                                    "line_commodity", "line_key").select(
        "order_id", "slot", F.lit(None).cast("long").alias("dish_id"),
        F.col("parent_id").alias("commodity_id"))
    lines = dish_slots.unionByName(good_slots)
    return _conform(_dense(lines, ["order_id", "slot"], cfg.offset("orders_composition")),
                    "orders_composition")


def generate_categories(spark: SparkSession, templates: DataFrame, schema=None,
                        start: int = 0) -> DataFrame:
    names = templates.where(F.col("category").isNotNull()).select(
        F.col("category").alias("name")).distinct()
    return _conform(assign_ids(names, ["name"], start), "categories", schema)


def generate_category_links(categories: DataFrame, dishes: DataFrame, commodities: DataFrame,
                            cfg: GenConfig) -> DataFrame:
    """About 80% of items get one link to a uniformly drawn category."""
    s = cfg.seed
    items = (dishes.select(F.lit(0).alias("kind"), F.col("id").alias("item"))
             .unionByName(commodities.select(F.lit(1).alias("kind"), F.col("id").alias("item")))
             .withColumn("item_key", F.concat_ws(":", "kind", "item")))
    linked = items.where(uniform(s, "linked", "item_key") < 0.8)
    drawn = sample_foreign_key(linked, categories, s, "link_category", "item_key")
    rows = drawn.select(
        "kind", "item",
        F.when(F.col("kind") == 0, F.col("item")).alias("dish_id"),
        F.when(F.col("kind") == 1, F.col("item")).alias("commodity_id"),
        F.col("parent_id").alias("category_id"))
    return _conform(_dense(rows, ["kind", "item"], cfg.offset("categories_to_targets")),
                    "categories_to_targets")


def generate_discounts(spark: SparkSession, cfg: GenConfig) -> DataFrame:
    s = cfg.seed
    o = cfg.offset("discounts")
    base = spark.range(o + 1, o + max(5, cfg.scale // 2) + 1)
    kind = between(s, "discount_type", 0, 2, "id")
    dtype = F.when(kind == 0, "percentage").when(kind == 1, "const").otherwise("extra_for_free")
    terms = (F.when(kind == 0, F.to_json(F.struct(
                between(s, "percentage", 0, 29, "id").cast("int").alias("percentage"))))
             .when(kind == 1, F.to_json(F.struct(
                 (between(s, "value", 0, 9, "id") * 100).cast("int").alias("value"))))
             .otherwise(F.to_json(F.struct(
                 between(s, "must_by", 1, 5, "id").cast("int").alias("must_by"),
                 between(s, "get_for_free", 1, 2, "id").cast("int").alias("get_for_free")))))
    words = F.concat_ws(" ", pick(s, "w1", FILLER, "id"), pick(s, "w2", FILLER, "id"),
                        F.lit("offer"))
    return _conform(base.select(
        "id", F.initcap(words).alias("name"),
        F.concat(words, F.lit(" for every order")).alias("description"), dtype.alias("type"),
        terms.alias("terms"), (uniform(s, "active", "id") < 0.5).alias("active")), "discounts")


def generate_discount_links(discounts: DataFrame, dishes: DataFrame, commodities: DataFrame,
                            cfg: GenConfig) -> DataFrame:
    """Per discount: with chance 2/3, 1-10 distinct dishes; with chance 2/3, or always
    when no dish was picked, 1-10 distinct commodities (capped at the pool size)."""
    s = cfg.seed
    flags = discounts.select(
        "id", (uniform(s, "has_dishes", "id") < 2 / 3).alias("with_dishes"),
        (uniform(s, "has_goods", "id") < 2 / 3).alias("with_goods"))
    dish_groups = flags.where("with_dishes").select("id")
    dish_pool = dishes.limit(1).groupBy().count().select(F.col("count") > 0).scalar()
    goods_groups = (flags.where(F.col("with_goods") | ~F.col("with_dishes") | ~dish_pool)
                    .select("id"))
    d = sample_distinct_per_group(dish_groups, dishes, between(s, "n_dishes", 1, 10, "id"), s,
                                  "discount_dish").select(
        F.lit(0).alias("kind"), F.col("group_id").alias("discount_id"), "slot",
        F.col("pool_id").alias("dish_id"), F.lit(None).cast("long").alias("commodity_id"))
    c = sample_distinct_per_group(goods_groups, commodities, between(s, "n_goods", 1, 10, "id"),
                                  s, "discount_goods").select(
        F.lit(1).alias("kind"), F.col("group_id").alias("discount_id"), "slot",
        F.lit(None).cast("long").alias("dish_id"), F.col("pool_id").alias("commodity_id"))
    return _conform(_dense(d.unionByName(c), ["discount_id", "kind", "slot"],
                           cfg.offset("discount_to_targets")),
                    "discount_to_targets")


# ------------------------------------------------------------------ whole dataset
def generate_dataset(spark: SparkSession, store: TableStore, cfg: GenConfig,
                     reset: bool = False) -> DataFrame:
    """Generate all tables with valid keys into ``store``, optionally after a reset.

    Like serial keys, new ids continue above each table's high-water mark, which
    a reset keeps; without a reset the new rows are added to what is stored.
    Tables are written parents first, and children are generated from the
    parent rows of this run read back from their written folder, so each job's
    lineage starts at a written table and old parents gain no new children.
    Nothing is visible until the final manifest commit.
    """
    if reset:
        reset_store(store, tuple(SCHEMAS))
    templates = builtin_templates(spark)

    cfg = replace(cfg, id_offsets=tuple((n, store.high_water_mark(n) or 0) for n in SCHEMAS))

    def put(name: str, df: DataFrame) -> DataFrame:
        location = store.write_snapshot(name, df)
        written = spark.read.schema(SCHEMAS[name]).parquet(location)
        store.add_location(name, location, written.agg(F.max("id")).first()[0])
        return written

    users = put("users", generate_users(spark, cfg))
    cards = put("user_cards", generate_user_cards(users, cfg))
    put("user_addresses", generate_user_addresses(users, cfg))
    couriers = put("couriers", generate_couriers(spark, cfg))
    payments = put("payments", generate_payments(spark, cards, cfg))
    orders = put("delivery_orders", generate_orders(users, couriers, payments, cfg))
    suppliers = put("suppliers", generate_suppliers(spark, cfg))
    dishes = put("dishes", generate_dishes(suppliers, templates, cfg))
    commodities = put("commodities", generate_commodities(suppliers, templates, cfg))
    put("orders_composition", generate_order_lines(orders, dishes, commodities, cfg))
    categories = put("categories", generate_categories(spark, templates,
                                                       start=cfg.offset("categories")))
    put("categories_to_targets", generate_category_links(categories, dishes, commodities, cfg))
    discounts = put("discounts", generate_discounts(spark, cfg))
    put("discount_to_targets", generate_discount_links(discounts, dishes, commodities, cfg))
    store.commit()
    return reduce(DataFrame.unionByName, [
        store.read(n).agg(F.lit(n).alias("table_name"), F.count("*").alias("row_count"))
        for n in SCHEMAS])


# ------------------------------------------------------------------ registered jobs
def gen_users(spark: SparkSession, source, scale: int = 1000, seed: int = 42) -> DataFrame:
    """Users at ``scale`` (50 per unit) in the schema of the given users table."""
    schema = Tables.of(spark, source).users.schema
    return generate_users(spark, GenConfig(scale, seed), schema)


def gen_user_cards(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """One to four Luhn-valid Visa- or Mastercard-style cards per given user."""
    return generate_user_cards(Tables.of(spark, source).users, GenConfig(seed=seed))


def gen_user_addresses(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """One to nine saved addresses per given user."""
    return generate_user_addresses(Tables.of(spark, source).users, GenConfig(seed=seed))


def gen_couriers(spark: SparkSession, source, scale: int = 1000, seed: int = 42) -> DataFrame:
    """``scale`` couriers with name, phone and a rating, in the given couriers schema."""
    schema = Tables.of(spark, source).couriers.schema
    return generate_couriers(spark, GenConfig(scale, seed), schema)


def gen_payments(spark: SparkSession, source, scale: int = 1000, seed: int = 42,
                 as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """300 x scale payments over the year before ``as_of``; online ones use given cards."""
    return generate_payments(spark, Tables.of(spark, source).user_cards,
                             GenConfig(scale, seed, as_of))


def gen_orders(spark: SparkSession, source, seed: int = 42,
               as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """One order per given payment, with a random given user and courier."""
    t = Tables.of(spark, source)
    return generate_orders(t.users, t.couriers, t.payments, GenConfig(seed=seed, as_of=as_of))


def gen_suppliers(spark: SparkSession, source, scale: int = 1000, seed: int = 42) -> DataFrame:
    """max(5, scale / 10) suppliers with opening hours on half hours."""
    schema = Tables.of(spark, source).suppliers.schema
    return generate_suppliers(spark, GenConfig(scale, seed), schema)


def gen_dishes(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Three to nine distinct catalogue dishes for each dish-selling supplier."""
    return generate_dishes(Tables.of(spark, source).suppliers, builtin_templates(spark),
                           GenConfig(seed=seed))


def gen_commodities(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Three to nine distinct catalogue goods for each grocery-selling supplier."""
    return generate_commodities(Tables.of(spark, source).suppliers, builtin_templates(spark),
                                GenConfig(seed=seed))


def gen_order_lines(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """One to nine lines per given order over the given dishes and commodities."""
    t = Tables.of(spark, source)
    return generate_order_lines(t.orders, t.dishes, t.commodities, GenConfig(seed=seed))


def gen_categories(spark: SparkSession, source) -> DataFrame:
    """Categories: the distinct cuisines and grocery groups of the item catalogue."""
    schema = Tables.of(spark, source).categories.schema
    return generate_categories(spark, builtin_templates(spark), schema)


def gen_category_links(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """About 80% of the given dishes and commodities linked to one random category."""
    t = Tables.of(spark, source)
    return generate_category_links(t.categories, t.dishes, t.commodities, GenConfig(seed=seed))


def gen_discounts(spark: SparkSession, source, scale: int = 1000, seed: int = 42) -> DataFrame:
    """Discounts at ``scale``; their ids serve the orders' ``discount_id`` column."""
    id_type = Tables.of(spark, source).orders.schema["discount_id"].dataType
    return generate_discounts(spark, GenConfig(scale, seed)).withColumn(
        "id", F.col("id").cast(id_type))


def gen_discount_links(spark: SparkSession, source, scale: int = 1000,
                       seed: int = 42) -> DataFrame:
    """Links of freshly generated discounts to the given dishes and commodities."""
    t = Tables.of(spark, source)
    cfg = GenConfig(scale, seed)
    return generate_discount_links(generate_discounts(spark, cfg), t.dishes, t.commodities, cfg)


def sample_foreign_key_job(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """A courier drawn uniformly for every order."""
    t = Tables.of(spark, source)
    return sample_foreign_key(t.orders.select("id"), t.couriers, seed, "sample_courier").select(
        "id", "parent_id")


def sample_distinct_per_group_job(spark: SparkSession, source, k: int = 5,
                                  seed: int = 42) -> DataFrame:
    """Five distinct dish ids for every supplier (fewer when the pool is smaller)."""
    t = Tables.of(spark, source)
    return sample_distinct_per_group(t.suppliers.select("id"), t.dishes, k, seed,
                                     "sample_dishes").select(
        F.col("group_id").alias("supplier_id"), F.col("pool_id").alias("dish_id"))


def assign_cohorts_job(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """The cohort (0 both, 1 dishes, 2 groceries) of every given supplier."""
    return assign_cohorts(Tables.of(spark, source).suppliers, seed)


def generate_dataset_job(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Generate a whole dataset at the scale of the given tables (50 users per unit)."""
    users = Tables.of(spark, source).users.count()
    store = TableStore(spark, new_run_dir(spark, "generated"))
    return generate_dataset(spark, store, GenConfig(max(1, users // 50), seed), reset=True)

