"""Data-quality audits of the store tables and the weekly batch.

Every audit is a single pass of conditional counts (``count_if``) per table,
or a per-row array of failed rules that is exploded only where something
failed.  Key checks group by the key once; id lookups are joins, left to AQE's
skew handling where a hot guest makes one join key heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guestlapse import config, schemas
from guestlapse.functions.values import (
    any_null,
    any_of,
    as_text,
    at_most,
    failed_rules,
    not_in,
    outside,
)
from guestlapse.operators.ranking import checkpoint
from guestlapse.operators.versions import current_bookings
from guestlapse.session import run_dir
from guestlapse.sources.tables import read_table, table_path

# Required columns and types per store table.
REQUIRED_COLUMNS = {
    "customers": [("customer_id", T.LongType()), ("join_date", T.DateType()), ("age", T.IntegerType()), ("job_category", T.StringType())],
    "bookings": [
        ("booking_id", T.StringType()),
        ("customer_id", T.LongType()),
        ("check_in_date", T.DateType()),
        ("check_out_date", T.DateType()),
        ("amount_spent", T.DoubleType()),
        ("room_type", T.StringType()),
        ("booking_channel", T.StringType()),
        ("num_adults", T.IntegerType()),
        ("num_children", T.IntegerType()),
        ("special_requests", T.StringType()),
        ("status", T.StringType()),
    ],
    "support_logs": [("customer_id", T.LongType()), ("date", T.TimestampNTZType()), ("log_text", T.StringType())],
}
NULLABLE = {"special_requests"}

# Columns declared by the store, all NOT NULL except special_requests.
DECLARED_COLUMNS = {
    "customers": ["customer_id", "join_date", "age", "job_category"],
    "bookings": [c for c, _ in REQUIRED_COLUMNS["bookings"]],
    "support_logs": ["interaction_id", "customer_id", "date", "log_text"],
}
PRIMARY_KEYS = {"customers": "customer_id", "bookings": "booking_id", "support_logs": "interaction_id"}


def _nights() -> Column:
    return F.datediff("check_out_date", "check_in_date")


def booking_value_rules() -> list[tuple[str, Column]]:
    """(column name, failing condition) of each booking value rule; null values never fail."""
    return [
        ("customer_id", at_most(F.col("customer_id"), 0)),
        ("amount_spent", outside(F.col("amount_spent"), *config.AMOUNT_RANGE)),
        ("num_adults", outside(F.col("num_adults"), *config.ADULTS_RANGE)),
        ("num_children", outside(F.col("num_children"), *config.CHILDREN_RANGE)),
        ("room_type", not_in(F.col("room_type"), config.ROOM_TYPES)),
        ("booking_channel", not_in(F.col("booking_channel"), config.BOOKING_CHANNELS)),
        ("status", not_in(F.col("status"), config.STATUSES)),
    ]


def customer_value_rules() -> list[tuple[str, Column]]:
    return [
        ("age", outside(F.col("age"), *config.AGE_RANGE)),
        ("job_category", not_in(F.col("job_category"), config.SEGMENTS)),
    ]


def _bad_values(df: DataFrame, key: str, rules: list[tuple[str, Column]], doubles: set[str]) -> DataFrame:
    """One row per input row and failed rule: key, rule_name, bad_value."""
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("rule_name"), as_text(F.col(name), name in doubles).alias("bad_value")))
            for name, cond in rules
        ]
    )
    return (
        df.select(key, F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("hit"))
        .select(key, "hit.rule_name", "hit.bad_value")
    )


def dq_booking_values(bookings: DataFrame) -> DataFrame:
    return _bad_values(bookings, "booking_id", booking_value_rules(), {"amount_spent"})


def dq_customer_values(customers: DataFrame) -> DataFrame:
    return _bad_values(customers, "customer_id", customer_value_rules(), set())


def dq_date_order(bookings: DataFrame) -> DataFrame:
    agg = bookings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("check_out_date") <= F.col("check_in_date")).alias("failed_rows"),
    )
    return agg.withColumn("passed", F.col("failed_rows") == 0)


def dq_stay_length(bookings: DataFrame) -> DataFrame:
    n = _nights()
    return (
        bookings.where(~n.between(*config.NIGHTS_RANGE))
        .groupBy(n.cast("int").alias("nights"))
        .agg(F.count(F.lit(1)).alias("booking_rows"))
    )


def dq_duplicate_keys(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Keys in more than one row, with the number of distinct whole rows among them."""
    parts = []
    for table, df, key in (("bookings", bookings, "booking_id"), ("customers", customers, "customer_id")):
        if key not in df.columns:
            continue
        whole = F.struct(*[F.col(c) for c in df.columns])
        # Few keys repeat: find them first, and compare whole rows of those only.
        repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        rows = df.join(checkpoint(repeated), F.col(key).eqNullSafe(F.col("_key")))
        agg = rows.groupBy(key, "occurrences").agg(F.count_distinct(whole).alias("distinct_rows"))
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
                "distinct_rows",
            )
        )
    if not parts:
        spark = bookings.sparkSession
        schema = "table_name string, key_value string, occurrences bigint, distinct_rows bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_support_logs(support_logs: DataFrame) -> DataFrame:
    cols = set(support_logs.columns)
    columns_ok = {"customer_id", "date", "log_text"} <= cols

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None)

    text = col_or_null("log_text")
    agg = support_logs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(text.isNull()).alias("null_text_rows"),
        F.count_if(text == "").alias("empty_text_rows"),
        F.count_if(col_or_null("customer_id") <= 0).alias("bad_customer_rows"),
        F.count_if(col_or_null("customer_id").isNull() | col_or_null("date").isNull()).alias("null_key_rows"),
    )
    failures = ["null_text_rows", "empty_text_rows", "bad_customer_rows", "null_key_rows"]
    passed = F.lit(columns_ok)
    for f in failures:
        passed = passed & (F.col(f) == 0)
    return agg.select(F.lit(columns_ok).alias("columns_ok"), "total_rows", *failures, passed.alias("passed"))


def _type_matches(actual: T.DataType, declared: T.DataType) -> bool:
    return actual == declared


def dq_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and required column: present, declared type, null rows and verdict."""
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables[table]
        stored = {f.name: f.dataType for f in df.schema.fields}
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c, _ in required if c in stored]
        ) if any(c in stored for c, _ in required) else df.agg(F.count(F.lit(1)).alias("_rows"))
        rows = []
        for c, dtype in required:
            present = c in stored
            type_ok = present and _type_matches(stored[c], dtype)
            nulls = F.col(c).cast("long") if present else F.lit(None).cast("long")
            ok = F.lit(present and type_ok) & (F.lit(c in NULLABLE) | F.coalesce(nulls == 0, F.lit(False)))
            rows.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(present).alias("is_present"),
                    F.lit(type_ok).alias("type_ok"),
                    nulls.alias("null_rows"),
                    ok.alias("passed"),
                )
            )
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_repeat_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once, counted per copy (one grouped count, no self-join)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rows"))
    )


def _known(ids: DataFrame) -> DataFrame:
    """Stored ids, written once so that Spark can split a hot guest of the joined bookings."""
    return checkpoint(ids.select("customer_id").distinct()).withColumn("_known", F.lit(True))


def _length_over(col: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def dq_constraints(customers: DataFrame, bookings: DataFrame, support_logs: DataFrame) -> DataFrame:
    """Violations of the declared primary keys, not-null columns, foreign keys and text lengths."""
    known = _known(customers)
    parts = []

    def scalar_rows(table: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
        return agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("constraint_name"), F.col(n).alias("violating_rows"))
                        for n, _ in checks
                    ]
                )
            ).alias("r")
        ).select("r.*")

    def with_fk(df: DataFrame) -> DataFrame:
        return df.join(known, "customer_id", "left")

    def not_null(table: str) -> Column:
        return any_null(*[c for c in DECLARED_COLUMNS[table] if c not in NULLABLE])

    parts.append(
        scalar_rows(
            "customers",
            customers,
            [("not_null", not_null("customers")), ("job_category_length", _length_over("job_category", config.MAX_SEGMENT_LENGTH))],
        )
    )
    fk = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    parts.append(
        scalar_rows(
            "bookings",
            with_fk(bookings),
            [
                ("not_null", not_null("bookings")),
                ("foreign_key", fk),
                ("room_type_length", _length_over("room_type", config.MAX_ROOM_TYPE_LENGTH)),
                ("booking_channel_length", _length_over("booking_channel", config.MAX_CHANNEL_LENGTH)),
                ("special_requests_length", _length_over("special_requests", config.MAX_REQUEST_LENGTH)),
                ("status_length", _length_over("status", config.MAX_STATUS_LENGTH)),
            ],
        )
    )
    parts.append(scalar_rows("support_logs", with_fk(support_logs), [("not_null", not_null("support_logs")), ("foreign_key", fk)]))
    for table, df in (("customers", customers), ("bookings", bookings), ("support_logs", support_logs)):
        parts.append(
            _key_repeat_rows(df, PRIMARY_KEYS[table]).select(
                F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), F.col("rows").alias("violating_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_rows(table: str, agg: DataFrame, names: list[str]) -> DataFrame:
    return agg.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule_name"), F.col(n).cast("long").alias("failed_rows")) for n in names]
            )
        ).alias("r")
    ).select("r.*")


def dq_batch_audit(customer_batch: DataFrame, booking_batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Failure counts per rule of the week's sign-ups and bookings, before they are merged."""
    ref_counts = customer_batch.groupBy("signup_ref").agg(F.count(F.lit(1)).alias("n"))
    cb = customer_batch.agg(
        F.count_if(outside(F.col("age"), *config.AGE_RANGE)).alias("age"),
        F.count_if(not_in(F.col("job_category"), config.SEGMENTS)).alias("job_category"),
    )
    repeated = ref_counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_ref"))
    cust_rows = _rule_rows("customer_batch", cb, ["age", "job_category"]).unionByName(
        _rule_rows("customer_batch", repeated, ["repeated_ref"])
    )
    refs = checkpoint(customer_batch.select("signup_ref").distinct()).withColumn("_ref_known", F.lit(True))
    bb = booking_batch.join(_known(customers), "customer_id", "left").join(refs, "signup_ref", "left")
    cid, ref = F.col("customer_id"), F.col("signup_ref")
    checks = [
        ("no_guest", cid.isNull() & ref.isNull()),
        ("unknown_customer", cid.isNotNull() & F.col("_known").isNull()),
        ("unknown_signup", cid.isNull() & ref.isNotNull() & F.col("_ref_known").isNull()),
        ("missing_id", F.col("booking_id").isNull()),
        *booking_value_rules(),
        ("date_order", F.coalesce(F.col("check_out_date") <= F.col("check_in_date"), F.lit(False))),
        ("nights", outside(_nights(), *config.NIGHTS_RANGE)),
    ]
    agg = bb.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    return cust_rows.unionByName(_rule_rows("booking_batch", agg, [n for n, _ in checks]))


def quality_audit(customers: DataFrame, bookings: DataFrame, support_logs: DataFrame) -> DataFrame:
    """Failing rows per validation rule, in rule order, marking each table's first failing check."""
    b_values = any_of(*[cond for _, cond in booking_value_rules()])
    b_schema = any_null(*[c for c in bookings.columns if c not in NULLABLE])
    b_rules = bookings.agg(
        F.count_if(b_schema).alias("schema"),
        F.count_if(b_values).alias("values"),
        F.count_if(F.coalesce(F.col("check_out_date") <= F.col("check_in_date"), F.lit(False))).alias("date_order"),
        F.count_if(outside(_nights(), *config.NIGHTS_RANGE)).alias("nights"),
    )
    b_dups = _key_repeat_rows(bookings, "booking_id").withColumnRenamed("rows", "duplicate_ids")
    c_values = any_of(*[cond for _, cond in customer_value_rules()])
    c_rules = customers.agg(
        F.count_if(any_null(*customers.columns)).alias("schema"), F.count_if(c_values).alias("values")
    )
    c_dups = _key_repeat_rows(customers, "customer_id").withColumnRenamed("rows", "duplicate_ids")
    text = F.col("log_text")
    s_rules = support_logs.agg(
        F.count_if(any_null("customer_id", "date")).alias("schema"),
        F.count_if(text.isNull() | (text == "")).alias("text"),
        F.count_if(at_most(F.col("customer_id"), 0)).alias("customer_id"),
    )
    order = {
        "bookings": ["schema", "values", "date_order", "duplicate_ids", "nights"],
        "customers": ["schema", "values", "duplicate_ids"],
        "support_logs": ["schema", "text", "customer_id"],
    }
    counted = (
        _rule_rows("bookings", b_rules, ["schema", "values", "date_order", "nights"])
        .unionByName(_rule_rows("bookings", b_dups, ["duplicate_ids"]))
        .unionByName(_rule_rows("customers", c_rules, ["schema", "values"]))
        .unionByName(_rule_rows("customers", c_dups, ["duplicate_ids"]))
        .unionByName(_rule_rows("support_logs", s_rules, ["schema", "text", "customer_id"]))
    )
    rank = None
    for table, names in order.items():
        for i, n in enumerate(names, start=1):
            cond = (F.col("table_name") == table) & (F.col("rule_name") == n)
            rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    ranked = counted.withColumn("rule_order", rank.cast("int"))
    # At most a dozen rule rows, so a per-table window over them is trivially small.
    first = F.min(F.when(F.col("failed_rows") > 0, F.col("rule_order"))).over(Window.partitionBy("table_name"))
    return ranked.select(
        "table_name", "rule_name", "rule_order", "failed_rows", F.coalesce(F.col("rule_order") == first, F.lit(False)).alias("is_first_failure")
    )


QUARANTINE_RULES = (
    "null_field",
    "customer_id",
    "unknown_customer",
    "amount",
    "adults",
    "children",
    "room_type",
    "channel",
    "status",
    "date_order",
    "nights",
    "request_length",
)


def booking_checks(null_columns: list[str], guest_rule: tuple[str, Column]) -> list[tuple[str, Column]]:
    """Ordered (reason, failing condition) checks of a booking row; a null fails only null_field."""
    return [
        ("null_field", any_null(*null_columns)),
        ("customer_id", at_most(F.col("customer_id"), 0)),
        guest_rule,
        ("amount", outside(F.col("amount_spent"), *config.AMOUNT_RANGE)),
        ("adults", outside(F.col("num_adults"), *config.ADULTS_RANGE)),
        ("children", outside(F.col("num_children"), *config.CHILDREN_RANGE)),
        ("room_type", not_in(F.col("room_type"), config.ROOM_TYPES)),
        ("channel", not_in(F.col("booking_channel"), config.BOOKING_CHANNELS)),
        ("status", not_in(F.col("status"), config.STATUSES)),
        ("date_order", F.coalesce(F.col("check_out_date") <= F.col("check_in_date"), F.lit(False))),
        ("nights", outside(_nights(), *config.NIGHTS_RANGE)),
        ("request_length", _length_over("special_requests", config.MAX_REQUEST_LENGTH)),
    ]


def batch_booking_checks(no_guest: Column) -> list[tuple[str, Column]]:
    """Checks of an incoming booking, which may lack its ids: new bookings and new guests have none yet."""
    optional = ("booking_id", "customer_id", "signup_ref", "special_requests")
    required = [f.name for f in schemas.TABLES["booking_batch"].fields if f.name not in optional]
    return booking_checks(required, ("no_guest", no_guest))


def check_current_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Every current booking with its failed rules (``reasons``) and ``is_valid``."""
    cur = current_bookings(bookings).join(_known(customers), "customer_id", "left")
    unknown = ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull())
    nullable_cols = [c for c in schemas.BOOKING_COLUMNS if c != "special_requests"]
    reasons = failed_rules(booking_checks(nullable_cols, unknown))
    return cur.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0).select(
        *schemas.BOOKING_COLUMNS, "is_valid", "reasons"
    )


def quarantine_bookings(spark: SparkSession, bookings: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Write valid current bookings to ``out_dir/clean`` and failures with reasons to ``out_dir/quarantine``."""
    checked = check_current_bookings(bookings, customers)
    staged = f"{out_dir}/checked"
    checked.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    written.where("is_valid").drop("is_valid", "reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
    written.where("NOT is_valid").drop("is_valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written.select("booking_id", "updated_at", "is_valid", "reasons")


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs -------------------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as stored, without imposing the declared schema (audits inspect what is there)."""
    return spark.read.parquet(table_path(tables_dir, name))


def dq_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_schema(spark, {t: _raw(spark, tables_dir, t) for t in REQUIRED_COLUMNS})


def dq_booking_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_booking_values(read_table(spark, tables_dir, "bookings"))


def dq_customer_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_customer_values(read_table(spark, tables_dir, "customers"))


def dq_date_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_date_order(read_table(spark, tables_dir, "bookings"))


def dq_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_duplicate_keys(_raw(spark, tables_dir, "bookings"), _raw(spark, tables_dir, "customers"))


def dq_stay_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_stay_length(read_table(spark, tables_dir, "bookings"))


def dq_support_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_support_logs(_raw(spark, tables_dir, "support_logs"))


def dq_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_constraints(*[read_table(spark, tables_dir, t) for t in ("customers", "bookings", "support_logs")])


def dq_batch_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq_batch_audit(*[read_table(spark, tables_dir, t) for t in ("customer_batch", "booking_batch", "customers")])


def quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_audit(*[read_table(spark, tables_dir, t) for t in ("customers", "bookings", "support_logs")])


def quarantine_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bookings(
        spark, read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "customers"), run_dir(spark, "quarantine_bookings")
    )


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("customers", "bookings", "support_logs", "customer_batch", "booking_batch", "churn_predictions")
    return table_counts(spark, {n: read_table(spark, tables_dir, n) for n in names})
