"""Per-operator jobs and data-quality reports on the three raw datasets.

Each function takes the Spark session and the folder of the tables and
returns a DataFrame; all heavy work stays in Spark (scans, joins,
aggregations, the distributed row numbering).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions import parsing as P
from arbor.operators import binning as B
from arbor.operators import encoding as E
from arbor.operators import rows as R
from arbor.plans import prepare as PR
from arbor.session import output_dir, read_table, reliable_checkpoint
from arbor.sources import lines as L

LINE_TABLES = ("collider_lines", "rank_lines", "flights")
# Most flights, about, that one task sorts to group equal ones (some 150 bytes each).
GROUPED_ROWS = 1_000_000


# ------------------------------------------------------------------ scanning


def scan_numeric_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid numeric CSV lines parsed into a float label and 28 float features.

    Invalid lines are written to ``<out_dir>/quarantine`` with the reason.
    """
    lines = read_table(spark, base_dir, "collider_lines")
    L.quarantine_numeric_csv(lines).write.parquet(f"{output_dir(spark, out_dir, 'scan_numeric_csv')}/quarantine")
    return L.scan_numeric_csv(lines)


def quarantine_collider_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric CSV lines that fail parsing, with the first failing check."""
    return L.quarantine_numeric_csv(read_table(spark, base_dir, "collider_lines"))


def scan_ranking_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ranking lines parsed into an integer grade and 137 features by position.

    Invalid lines are written to ``<out_dir>/quarantine`` with the reason.
    """
    lines = read_table(spark, base_dir, "rank_lines")
    L.quarantine_ranking_text(lines).write.parquet(f"{output_dir(spark, out_dir, 'scan_ranking_text')}/quarantine")
    return L.scan_ranking_text(lines)


def quarantine_rank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking lines that fail parsing, with the first failing check."""
    return L.quarantine_ranking_text(read_table(spark, base_dir, "rank_lines"))


def count_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and valid records per source file of the three line-oriented inputs."""
    dense = read_table(spark, base_dir, "collider_lines")
    rank = read_table(spark, base_dir, "rank_lines")
    flights = read_table(spark, base_dir, "flights")
    from arbor.functions import parsing as P

    dense_ok = P.dense_reason(P.dense_fields(F.col("line"))).isNull()
    rank_ok = P.rank_reason(P.rank_tokens(F.col("line"))).isNull()

    def per_file(df: DataFrame, name: str, ok) -> DataFrame:
        return df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_records"), F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_valid")
        ).select(F.lit(name).alias("table_name"), "source_file", "n_records", "n_valid")

    return (
        per_file(dense, "collider_lines", dense_ok)
        .unionByName(per_file(rank, "rank_lines", rank_ok))
        .unionByName(per_file(flights, "flights", F.lit(True)))
    )


# ----------------------------------------------------------------- row order


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight's 0-based position in (source_file, line_no) order, computed distributed."""
    flights = read_table(spark, base_dir, "flights").select("flight_id", "source_file", "line_no")
    return R.number_file_rows(flights, "flight_id").select("flight_id", "row_id")


def head_rows(spark: SparkSession, base_dir: str, n: int = 1_500_000) -> DataFrame:
    """The first ``n`` lines of the numeric CSV table in file order, valid or not."""
    lines = read_table(spark, base_dir, "collider_lines").select("line_id", "source_file", "line_no")
    return R.head_rows(lines, n, "line_id").select("line_id", "row_id")


def positional_split(spark: SparkSession, base_dir: str, a: int = 1_000_000, b: int = 500_000) -> DataFrame:
    """First ``a`` lines 'train', next ``b`` 'test', by file position; later lines dropped."""
    lines = read_table(spark, base_dir, "collider_lines").select("line_id", "source_file", "line_no")
    return R.positional_split(lines, a, b, "line_id").select("line_id", "row_id", "split")


def append_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation ranking rows appended after the training rows, numbered on."""
    return PR.append_validation_rows(spark, base_dir)


def concat_tagged(spark: SparkSession, base_dir: str, n_train: int = PR.CATEGORICAL_TRAIN_ROWS) -> DataFrame:
    """Capped train flights and all test flights stacked with a split tag and in-split positions."""
    kept = PR.kept_flights(read_table(spark, base_dir, "flights"), n_train)
    parts = {
        s: kept.where(F.col("split") == s).select("flight_id", "row_id").drop("split")
        for s in ("train", "test")
    }
    return R.concat_tagged(parts).select("flight_id", "split", "row_id")


# ------------------------------------------------------------------ features


def separate_label(spark: SparkSession, base_dir: str, label_position: int = 0) -> DataFrame:
    """Each valid numeric line split into the label at ``label_position`` and the other values."""
    fields = L.scan_numeric_csv_fields(read_table(spark, base_dir, "collider_lines"))
    label, features = E.separate_label(F.col("values"), 29, label_position)
    return fields.select("line_id", label.alias("label"), features.alias("features"))


def binarize_label(spark: SparkSession, base_dir: str, token: str = "Y") -> DataFrame:
    """The delay flag as a 0/1 label: 1 only for an exact match of ``token``."""
    flights = read_table(spark, base_dir, "flights")
    return flights.select("flight_id", E.binarize_label(F.col("dep_delayed_15min"), token).alias("label"))


def assemble_features(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("dep_time", "distance")) -> DataFrame:
    """The chosen flight columns packed into one float32 array, nulls kept."""
    flights = read_table(spark, base_dir, "flights")
    return flights.select("flight_id", E.assemble_features(columns).alias("features"))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator ids of each flight under one vocabulary over all flights."""
    flights = read_table(spark, base_dir, "flights")
    vocabulary = E.build_vocabulary(flights)
    return E.one_hot_ids(flights, vocabulary).select("flight_id", "indicator_ids")


def category_vocabulary(spark: SparkSession, base_dir: str, n_train: int = PR.CATEGORICAL_TRAIN_ROWS) -> DataFrame:
    """The shared vocabulary of the kept flights with indicator ids, names and per-split counts."""
    kept = PR.kept_flights(read_table(spark, base_dir, "flights"), n_train)
    vocabulary = E.build_vocabulary(kept)
    counts = (
        E.category_values(kept.select("split", *E.FLIGHT_CATEGORIES))
        .groupBy("column_name", "value")
        .agg(
            F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
            F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
        )
    )
    return vocabulary.join(counts, ["column_name", "value"]).select(
        "column_name", "value", "indicator_id", "indicator_name", "n_train", "n_test"
    )


def unseen_test_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values of test flights that no kept train flight has."""
    vocab = category_vocabulary(spark, base_dir)
    return vocab.where(F.col("n_train") == 0).select("column_name", "value", "n_test")


def sparse_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse vectors of the prepared flights: dep_time, distance, then the indicators."""
    table = PR.prepared_categorical(spark, base_dir)
    out = E.sparse_vectors(table.rows, ["dep_time", "distance"], table.vocabulary_size)
    return out.select("flight_id", "split", "size", "indices", "values")


def approx_category_cardinality(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct values of each flight category column."""
    flights = read_table(spark, base_dir, "flights")
    row = flights.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in E.FLIGHT_CATEGORIES])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct")) for c in E.FLIGHT_CATEGORIES])
        ).alias("s")
    ).select("s.column_name", "s.approx_distinct")


def flight_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw spelling of the delay flag, its 0/1 label and its count in train and test files."""
    flights = read_table(spark, base_dir, "flights")
    return flights.groupBy(F.col("dep_delayed_15min").alias("raw_value")).agg(
        F.sum(F.when(F.col("source_file").startswith("train-"), 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("source_file").startswith("test-"), 1).otherwise(0)).cast("long").alias("n_test"),
    ).select("raw_value", E.binarize_label(F.col("raw_value")).alias("label"), "n_train", "n_test")


def redelivered_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of flights in one file whose nine data columns are equal (nulls equal).

    Flights are stored in a few bytes each, so a part of a file as large as Spark gives to a
    task can hold many millions.  They are dealt out first, as grouping sorts all rows of a task.
    """
    flights = read_table(spark, base_dir, "flights")
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(flights.count() / GROUPED_ROWS))
    flights = flights.select("flight_id", "line_no", "source_file", *E.FLIGHT_COLUMNS).repartition(parts, "flight_id")
    first = F.min(F.struct("line_no", "flight_id"))
    return (
        flights.groupBy("source_file", *E.FLIGHT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"), first.alias("first"))
        .where(F.col("n_copies") >= 2)
        .select("source_file", F.col("first.flight_id").alias("first_flight_id"), "n_copies")
    )


# ------------------------------------------------------- prepared-data reports


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label and split of each prepared dataset, with their share of the split."""
    dense = PR.prepared_dense(spark, base_dir).select(F.lit("dense").alias("dataset"), "split", "label")
    ranking = PR.prepared_ranking(spark, base_dir).select(F.lit("ranking").alias("dataset"), "split", "label")
    flights = PR.kept_flights(read_table(spark, base_dir, "flights"))
    cat = flights.select(
        F.lit("categorical").alias("dataset"), "split",
        E.binarize_label(F.col("dep_delayed_15min")).cast("double").alias("label"),
    )
    counts = dense.unionByName(ranking).unionByName(cat).groupBy("dataset", "split", "label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    totals = counts.groupBy("dataset", "split").agg(F.sum("n_rows").alias("_total"))
    return counts.join(totals, ["dataset", "split"]).select(
        "dataset", "split", "label", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def infer_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct train labels per prepared dataset and the objective that count implies."""
    dense = PR.prepared_dense(spark, base_dir).select(F.lit("dense").alias("dataset"), "split", "label")
    ranking = PR.prepared_ranking(spark, base_dir).select(F.lit("ranking").alias("dataset"), "split", "label")
    flights = PR.kept_flights(read_table(spark, base_dir, "flights"))
    cat = flights.select(
        F.lit("categorical").alias("dataset"), "split",
        E.binarize_label(F.col("dep_delayed_15min")).cast("double").alias("label"),
    )
    train = dense.unionByName(ranking).unionByName(cat).where((F.col("split") == "train") & F.col("label").isNotNull())
    labels = train.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("_n"))
    stats = labels.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.sum(F.when(F.col("label") != F.floor("label"), 1).otherwise(0)).alias("fractional"),
    )
    dense_labels = (F.col("lo") == 0) & (F.col("hi") == F.col("n_classes") - 1) & (F.col("fractional") == 0)
    objective = (
        F.when((F.col("n_classes") < 2) | ~dense_labels, F.lit("invalid"))
        .when(F.col("n_classes") == 2, F.lit("binary"))
        .otherwise(F.lit("multiclass"))
    )
    names = spark.createDataFrame([("dense",), ("ranking",), ("categorical",)], "dataset string")
    return names.join(stats, "dataset", "left").select(
        "dataset", F.coalesce("n_classes", F.lit(0)).cast("long").alias("n_classes"),
        F.coalesce(objective, F.lit("invalid")).alias("objective"),
    )


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, missing values, minimum, maximum and mean of each dense feature per split."""
    prepared = PR.prepared_dense(spark, base_dir)
    long = prepared.select("split", F.posexplode("features").alias("feature", "value"))
    present = F.col("value").isNotNull()
    return long.groupBy("split", F.col("feature").cast("int").alias("feature")).agg(
        F.sum(F.when(present, 1).otherwise(0)).cast("long").alias("n_present"),
        F.sum(F.when(present, 0).otherwise(1)).cast("long").alias("n_missing"),
        F.min(F.col("value").cast("double")).alias("min_value"),
        F.max(F.col("value").cast("double")).alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
    )


def train_test_overlap(
    spark: SparkSession, base_dir: str, n_train: int = PR.DENSE_TRAIN_ROWS, n_test: int = PR.DENSE_TEST_ROWS
) -> DataFrame:
    """Test rows whose label and 28 features equal a train row (nulls equal), with the copy count.

    Train rows are pre-aggregated to one row per distinct content before the
    join, so a content repeated many times never multiplies rows.
    """
    prepared = PR.prepared_dense(spark, base_dir, n_train=n_train, n_test=n_test)
    key = F.transform("features", lambda x: F.coalesce(x, F.lit(float("nan")).cast("float")))
    content = prepared.select("line_id", "split", "label", key.alias("content"))
    train = content.where(F.col("split") == "train").groupBy("label", "content").agg(
        F.count(F.lit(1)).alias("n_train_copies")
    )
    test = content.where(F.col("split") == "test")
    return test.join(train, ["label", "content"]).select("line_id", "n_train_copies")


def query_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (split, query id) of the ranking data, with the count of each grade."""
    rows = PR.prepared_ranking(spark, base_dir)
    per = rows.select("split", F.get("features", 0).cast("long").alias("qid"), F.col("label").cast("int").alias("grade"))
    agg = per.groupBy("split", "qid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.sum(F.when(F.col("grade") == g, 1).otherwise(0)).cast("long").alias(f"g{g}") for g in range(5)],
        F.max("grade").alias("max_grade"),
    )
    return agg.select("split", "qid", "n_lines", F.array(*[F.col(f"g{g}") for g in range(5)]).alias("grade_counts"), "max_grade")


# ------------------------------------------------------------------- binning


def _dense_train_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.feature_values(PR.prepared_dense(spark, base_dir).where(F.col("split") == "train"))


def quantile_bins(spark: SparkSession, base_dir: str, max_bin: int = B.DEFAULT_MAX_BIN) -> DataFrame:
    """Exact per-feature cuts of the dense train rows at sorted positions floor(n*k/max_bin)."""
    return B.exact_cuts(_dense_train_values(spark, base_dir), max_bin)


def quantile_bins_approx(spark: SparkSession, base_dir: str, max_bin: int = B.DEFAULT_MAX_BIN) -> DataFrame:
    """Approximate per-feature cuts of the dense train rows (rank error 0.001 n)."""
    return B.approx_cuts(_dense_train_values(spark, base_dir), max_bin, rank_error=0.001)


def approx_feature_quantiles(spark: SparkSession, base_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles and median of each dense feature over the train rows.

    A feature without values has n = 0 and no quartiles.
    """
    values = _dense_train_values(spark, base_dir)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], int(round(1.0 / rank_error)))
    found = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    features = spark.range(P.DENSE_WIDTH - 1).select(F.col("id").cast("int").alias("feature"))
    return features.join(found, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q75")
    )


def bin_features(
    spark: SparkSession, base_dir: str, max_bin: int = B.DEFAULT_MAX_BIN,
    n_train: int = PR.DENSE_TRAIN_ROWS, n_test: int = PR.DENSE_TEST_ROWS,
) -> DataFrame:
    """Every dense feature value of train and test rows replaced by its bin under the train cuts."""
    prepared = PR.prepared_dense(spark, base_dir, n_train=n_train, n_test=n_test)
    cuts = B.collect_cuts(B.exact_cuts(B.feature_values(prepared.where(F.col("split") == "train")), max_bin), 28)
    return B.bin_array(prepared, cuts).select("line_id", "split", "bins")


def feature_drift(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Population stability index of each ranking feature between train and test rows.

    Bins are the exact ``n_bins``-quantile cuts of the train rows (missing
    values a bin of their own); a large index flags a feature whose test
    distribution moved away from what the model was trained on.
    """
    from arbor.operators.metrics import population_stability

    prepared = PR.prepared_ranking(spark, base_dir)
    train_values = B.feature_values(prepared.where(F.col("split") == "train"))
    cuts = B.collect_cuts(B.exact_cuts(train_values, n_bins), P.RANK_FEATURES)
    # Materialise the bins: the 137-column bucketing projection is then planned once.
    binned = reliable_checkpoint(B.bin_array(prepared.select("split", "features"), cuts).select("split", "bins"))
    drift = population_stability(binned, "bins", "split", "train", "test")
    return drift.select(F.col("feature").cast("int").alias("feature"), "n_reference", "n_current", "psi").withColumnRenamed(
        "n_reference", "n_train"
    ).withColumnRenamed("n_current", "n_test")


# Reference SQL (DuckDB, tables as views) stating what these queries return.

BINARIZE_LABEL_SQL = """
SELECT flight_id, CAST(CASE WHEN dep_delayed_15min = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS label FROM flights
"""

FLIGHT_LABEL_VALUES_SQL = """
SELECT dep_delayed_15min AS raw_value,
       CAST(CASE WHEN dep_delayed_15min = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS label,
       CAST(count(*) FILTER (WHERE starts_with(source_file, 'train-')) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE starts_with(source_file, 'test-')) AS BIGINT) AS n_test
FROM flights GROUP BY dep_delayed_15min
"""

REDELIVERED_FLIGHTS_SQL = """
SELECT source_file, arg_min(flight_id, line_no) AS first_flight_id, CAST(count(*) AS BIGINT) AS n_copies
FROM flights
GROUP BY source_file, month, day_of_month, day_of_week, dep_time, unique_carrier, origin, dest, distance,
         dep_delayed_15min
HAVING count(*) >= 2
"""

HEAD_ROWS_SQL = """
SELECT line_id, CAST(row_number() OVER (ORDER BY source_file, line_no, line_id) - 1 AS BIGINT) AS row_id
FROM collider_lines
QUALIFY row_id < 1500000
"""

POSITIONAL_SPLIT_SQL = """
SELECT line_id, row_id, CASE WHEN row_id < 1000000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT line_id, CAST(row_number() OVER (ORDER BY source_file, line_no, line_id) - 1 AS BIGINT) AS row_id
      FROM collider_lines)
WHERE row_id < 1500000
"""

_FLIGHT_CATEGORY_VALUES_SQL = """
    SELECT flight_id, source_file, 0 AS pos, 'month' AS column_name, month AS value FROM flights
    UNION ALL SELECT flight_id, source_file, 1, 'day_of_month', day_of_month FROM flights
    UNION ALL SELECT flight_id, source_file, 2, 'day_of_week', day_of_week FROM flights
    UNION ALL SELECT flight_id, source_file, 3, 'unique_carrier', unique_carrier FROM flights
    UNION ALL SELECT flight_id, source_file, 4, 'origin', origin FROM flights
    UNION ALL SELECT flight_id, source_file, 5, 'dest', dest FROM flights
"""

ONE_HOT_ENCODE_SQL = f"""
WITH cats AS ({_FLIGHT_CATEGORY_VALUES_SQL}),
vocab AS (
    SELECT pos, value, CAST(row_number() OVER (ORDER BY pos, value) - 1 AS INTEGER) AS indicator_id
    FROM (SELECT DISTINCT pos, value FROM cats WHERE value IS NOT NULL)
)
SELECT f.flight_id,
       CAST(coalesce(list(v.indicator_id ORDER BY v.indicator_id) FILTER (WHERE v.indicator_id IS NOT NULL), [])
            AS INTEGER[]) AS indicator_ids
FROM flights f
LEFT JOIN cats c ON c.flight_id = f.flight_id
LEFT JOIN vocab v ON v.pos = c.pos AND v.value = c.value
GROUP BY f.flight_id
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH ordered AS (
    SELECT flight_id, starts_with(source_file, 'train-') AS is_train,
           row_number() OVER (PARTITION BY starts_with(source_file, 'train-')
                              ORDER BY source_file, line_no, flight_id) - 1 AS row_id
    FROM flights WHERE starts_with(source_file, 'train-') OR starts_with(source_file, 'test-')
),
kept AS (SELECT flight_id, is_train FROM ordered WHERE NOT is_train OR row_id < 1000000),
cats AS (
    SELECT c.*, k.is_train FROM ({_FLIGHT_CATEGORY_VALUES_SQL}) c JOIN kept k USING (flight_id)
    WHERE c.value IS NOT NULL
)
SELECT column_name, value,
       CAST(row_number() OVER (ORDER BY min(pos), value) - 1 AS INTEGER) AS indicator_id,
       column_name || '_' || value AS indicator_name,
       CAST(count(*) FILTER (WHERE is_train) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE NOT is_train) AS BIGINT) AS n_test
FROM cats GROUP BY column_name, value
"""

ASSIGN_ROW_IDS_SQL = """
SELECT flight_id, CAST(row_number() OVER (ORDER BY source_file, line_no, flight_id) - 1 AS BIGINT) AS row_id
FROM flights
"""

UNSEEN_TEST_CATEGORIES_SQL = f"""
SELECT column_name, value, n_test FROM ({CATEGORY_VOCABULARY_SQL}) WHERE n_train = 0
"""

_DENSE_CHECKED_SQL = rf"""
    SELECT line_id, source_file, line_no, f,
           CASE WHEN len(f) <> {P.DENSE_WIDTH} THEN 'width'
                WHEN NOT regexp_full_match(f[1], '{P.DECIMAL}') THEN 'label'
                WHEN NOT list_bool_and(list_transform(f[2:{P.DENSE_WIDTH}],
                         lambda v: regexp_full_match(v, '{P.DECIMAL}') OR v = '' OR lower(v) = 'nan')) THEN 'value'
           END AS reason
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM collider_lines)
"""

_RANK_CHECKED_SQL = rf"""
    SELECT line_id, source_file, line_no, t,
           CASE WHEN NOT regexp_full_match(t[1], '{P.INTEGER}') THEN 'label'
                WHEN len(t) - 1 <> {P.RANK_FEATURES} THEN 'width'
                WHEN NOT list_bool_and(list_transform(t[2:], lambda x: regexp_full_match(x, '{P.RANK_TOKEN}')))
                     THEN 'token'
           END AS reason
    FROM (SELECT *, string_split(regexp_replace(line, '[ \r\n]+$', ''), ' ') AS t FROM rank_lines)
"""

SCAN_NUMERIC_CSV_SQL = f"""
SELECT line_id, CAST(f[1] AS FLOAT) AS label,
       list_transform(f[2:{P.DENSE_WIDTH}],
                      lambda v: CASE WHEN v = '' OR lower(v) = 'nan' THEN NULL ELSE CAST(v AS FLOAT) END) AS features
FROM ({_DENSE_CHECKED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_COLLIDER_LINES_SQL = f"""
SELECT line_id, source_file, line_no, reason FROM ({_DENSE_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

SCAN_RANKING_TEXT_SQL = f"""
SELECT line_id, TRY_CAST(t[1] AS INTEGER) AS label,
       list_transform(t[2:], lambda x: CAST(CAST(string_split(x, ':')[-1] AS DOUBLE) AS FLOAT)) AS features
FROM ({_RANK_CHECKED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_RANK_LINES_SQL = f"""
SELECT line_id, source_file, line_no, reason FROM ({_RANK_CHECKED_SQL}) WHERE reason IS NOT NULL
"""

COUNT_RECORDS_SQL = f"""
SELECT 'collider_lines' AS table_name, source_file, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_valid
FROM ({_DENSE_CHECKED_SQL}) GROUP BY source_file
UNION ALL
SELECT 'rank_lines', source_file, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT)
FROM ({_RANK_CHECKED_SQL}) GROUP BY source_file
UNION ALL
SELECT 'flights', source_file, CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM flights GROUP BY source_file
"""

_DENSE_VALID_SQL = f"""
    SELECT line_id, source_file, line_no, CAST(f[1] AS FLOAT) AS label,
           list_transform(f[2:{P.DENSE_WIDTH}],
                          lambda v: CASE WHEN v = '' OR lower(v) = 'nan' THEN NULL ELSE CAST(v AS FLOAT) END) AS features
    FROM ({_DENSE_CHECKED_SQL}) WHERE reason IS NULL
"""

PREPARE_DENSE_SQL = f"""
SELECT line_id, row_id, CASE WHEN row_id < {PR.DENSE_TRAIN_ROWS} THEN 'train' ELSE 'test' END AS split,
       features, CAST(label AS DOUBLE) AS label
FROM (SELECT *, CAST(row_number() OVER (ORDER BY source_file, line_no, line_id) - 1 AS BIGINT) AS row_id
      FROM ({_DENSE_VALID_SQL}))
WHERE row_id < {PR.DENSE_TRAIN_ROWS + PR.DENSE_TEST_ROWS}
"""

PREPARE_RANKING_SQL = f"""
WITH valid AS (
    SELECT line_id, source_file, line_no, TRY_CAST(t[1] AS INTEGER) AS label,
           list_transform(t[2:], lambda x: CAST(CAST(string_split(x, ':')[-1] AS DOUBLE) AS FLOAT)) AS features,
           CASE WHEN starts_with(source_file, 'train-') THEN 0 WHEN starts_with(source_file, 'vali-') THEN 1
                WHEN starts_with(source_file, 'test-') THEN 2 END AS kind
    FROM ({_RANK_CHECKED_SQL}) WHERE reason IS NULL
)
SELECT line_id, CASE WHEN kind < 2 THEN 'train' ELSE 'test' END AS split,
       CAST(row_number() OVER (PARTITION BY kind < 2 ORDER BY kind, source_file, line_no, line_id) - 1 AS BIGINT)
           AS row_id,
       features, CAST(label AS DOUBLE) AS label
FROM valid WHERE kind IS NOT NULL
"""

FEATURE_SUMMARY_SQL = f"""
WITH long AS (
    SELECT split, UNNEST(range({P.DENSE_WIDTH - 1})) AS feature, UNNEST(features) AS value
    FROM ({PREPARE_DENSE_SQL})
)
SELECT split, CAST(feature AS INTEGER) AS feature,
       CAST(count(value) AS BIGINT) AS n_present, CAST(count(*) - count(value) AS BIGINT) AS n_missing,
       min(CAST(value AS DOUBLE)) AS min_value, max(CAST(value AS DOUBLE)) AS max_value,
       avg(CAST(value AS DOUBLE)) AS mean_value
FROM long GROUP BY split, feature
"""

TRAIN_TEST_OVERLAP_SQL = f"""
WITH p AS ({PREPARE_DENSE_SQL}),
train AS (SELECT label, features, count(*) AS n FROM p WHERE split = 'train' GROUP BY label, features)
SELECT t.line_id, CAST(tr.n AS BIGINT) AS n_train_copies
FROM p t JOIN train tr ON t.label = tr.label AND t.features IS NOT DISTINCT FROM tr.features
WHERE t.split = 'test'
"""

QUERY_GROUP_SIZES_SQL = f"""
WITH p AS (SELECT split, CAST(features[1] AS BIGINT) AS qid, CAST(label AS INTEGER) AS grade
           FROM ({PREPARE_RANKING_SQL}))
SELECT split, qid, CAST(count(*) AS BIGINT) AS n_lines,
       [CAST(count(*) FILTER (WHERE grade = 0) AS BIGINT), CAST(count(*) FILTER (WHERE grade = 1) AS BIGINT),
        CAST(count(*) FILTER (WHERE grade = 2) AS BIGINT), CAST(count(*) FILTER (WHERE grade = 3) AS BIGINT),
        CAST(count(*) FILTER (WHERE grade = 4) AS BIGINT)] AS grade_counts,
       max(grade) AS max_grade
FROM p GROUP BY split, qid
"""

_KEPT_FLIGHT_LABELS_SQL = f"""
    SELECT split, CAST(CASE WHEN dep_delayed_15min = 'Y' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM (SELECT *, CASE WHEN starts_with(source_file, 'train-') THEN 'train'
                         WHEN starts_with(source_file, 'test-') THEN 'test' END AS split,
                 row_number() OVER (PARTITION BY starts_with(source_file, 'train-')
                                    ORDER BY source_file, line_no, flight_id) - 1 AS row_id
          FROM flights)
    WHERE split = 'test' OR (split = 'train' AND row_id < {PR.CATEGORICAL_TRAIN_ROWS})
"""

_PREPARED_LABELS_SQL = f"""
    SELECT 'dense' AS dataset, split, label FROM ({PREPARE_DENSE_SQL})
    UNION ALL SELECT 'ranking', split, label FROM ({PREPARE_RANKING_SQL})
    UNION ALL SELECT 'categorical', split, label FROM ({_KEPT_FLIGHT_LABELS_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT dataset, split, label, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, split) AS share
FROM ({_PREPARED_LABELS_SQL}) GROUP BY dataset, split, label
"""

INFER_TASK_SQL = f"""
WITH stats AS (
    SELECT dataset, count(DISTINCT label) AS n, min(label) AS lo, max(label) AS hi,
           bool_and(label = floor(label)) AS whole
    FROM ({_PREPARED_LABELS_SQL}) WHERE split = 'train' AND label IS NOT NULL GROUP BY dataset
),
names AS (SELECT * FROM (VALUES ('dense'), ('ranking'), ('categorical')) v(dataset))
SELECT d.dataset, CAST(coalesce(s.n, 0) AS BIGINT) AS n_classes,
       CASE WHEN s.n IS NULL OR s.n < 2 OR NOT (s.lo = 0 AND s.hi = s.n - 1 AND s.whole) THEN 'invalid'
            WHEN s.n = 2 THEN 'binary' ELSE 'multiclass' END AS objective
FROM names d LEFT JOIN stats s USING (dataset)
"""

SEPARATE_LABEL_SQL = f"""
SELECT line_id, label, features FROM ({_DENSE_VALID_SQL})
"""

ASSEMBLE_FEATURES_SQL = """
SELECT flight_id, [CAST(dep_time AS FLOAT), CAST(distance AS FLOAT)] AS features FROM flights
"""

APPEND_ROWS_SQL = f"""
WITH valid AS (
    SELECT line_id, source_file, line_no,
           CASE WHEN starts_with(source_file, 'train-') THEN 'train'
                WHEN starts_with(source_file, 'vali-') THEN 'vali' END AS part
    FROM ({_RANK_CHECKED_SQL}) WHERE reason IS NULL
)
SELECT line_id, part,
       CAST(row_number() OVER (ORDER BY part = 'vali', source_file, line_no, line_id) - 1 AS BIGINT) AS row_id
FROM valid WHERE part IS NOT NULL
"""

CONCAT_TAGGED_SQL = f"""
SELECT flight_id, split, CAST(row_id AS BIGINT) AS row_id
FROM (SELECT *, CASE WHEN starts_with(source_file, 'train-') THEN 'train'
                     WHEN starts_with(source_file, 'test-') THEN 'test' END AS split,
             row_number() OVER (PARTITION BY starts_with(source_file, 'train-')
                                ORDER BY source_file, line_no, flight_id) - 1 AS row_id
      FROM flights WHERE starts_with(source_file, 'train-') OR starts_with(source_file, 'test-'))
WHERE split = 'test' OR row_id < {PR.CATEGORICAL_TRAIN_ROWS}
"""

QUANTILE_BINS_SQL = f"""
WITH p AS ({PREPARE_DENSE_SQL}),
long AS (SELECT UNNEST(range({P.DENSE_WIDTH - 1})) AS feature, UNNEST(features) AS value FROM p WHERE split = 'train'),
c AS (SELECT CAST(feature AS INTEGER) AS feature, CAST(value AS DOUBLE) AS value FROM long
      WHERE value IS NOT NULL AND NOT isnan(value)),
stats AS (SELECT feature, count(*) AS n, count(DISTINCT value) AS nd FROM c GROUP BY feature),
few_cuts AS (
    SELECT feature, value FROM (
        SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS r
        FROM (SELECT DISTINCT c.feature, c.value FROM c JOIN stats s USING (feature) WHERE s.nd <= {B.DEFAULT_MAX_BIN})
    ) WHERE r > 1
),
ranked AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS pos FROM c),
targets AS (SELECT feature, n, UNNEST(range(1, {B.DEFAULT_MAX_BIN})) AS k FROM stats WHERE nd > {B.DEFAULT_MAX_BIN}),
many_cuts AS (
    SELECT DISTINCT r.feature, r.value FROM ranked r JOIN targets t
    ON r.feature = t.feature AND r.pos = (t.n * t.k) // {B.DEFAULT_MAX_BIN}
)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS cut_index,
       value AS cut
FROM (SELECT * FROM few_cuts UNION ALL SELECT * FROM many_cuts)
"""

BIN_FEATURES_SQL = f"""
WITH cuts AS ({QUANTILE_BINS_SQL}),
p AS ({PREPARE_DENSE_SQL}),
long AS (SELECT line_id, split, UNNEST(range({P.DENSE_WIDTH - 1})) AS feature, UNNEST(features) AS value FROM p),
b AS (
    SELECT l.line_id, l.split, l.feature,
           CASE WHEN l.value IS NULL OR isnan(l.value) THEN -1
                ELSE (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.cut <= CAST(l.value AS DOUBLE))
           END AS bin
    FROM long l
)
SELECT line_id, split, list(CAST(bin AS INTEGER) ORDER BY feature) AS bins FROM b GROUP BY line_id, split
"""

PREPARE_CATEGORICAL_SQL = f"""
WITH numbered AS (
    SELECT *, CASE WHEN starts_with(source_file, 'train-') THEN 'train'
                   WHEN starts_with(source_file, 'test-') THEN 'test' END AS split,
           CAST(row_number() OVER (PARTITION BY starts_with(source_file, 'train-')
                                   ORDER BY source_file, line_no, flight_id) - 1 AS BIGINT) AS row_id
    FROM flights WHERE starts_with(source_file, 'train-') OR starts_with(source_file, 'test-')
),
kept AS (SELECT * FROM numbered WHERE split = 'test' OR row_id < {PR.CATEGORICAL_TRAIN_ROWS}),
vocab AS (SELECT column_name, value, indicator_id FROM ({CATEGORY_VOCABULARY_SQL})),
cats AS ({_FLIGHT_CATEGORY_VALUES_SQL})
SELECT k.flight_id, k.split, k.row_id,
       CAST(CASE WHEN k.dep_delayed_15min = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS label, k.dep_time, k.distance,
       CAST(coalesce(list(v.indicator_id ORDER BY v.indicator_id) FILTER (WHERE v.indicator_id IS NOT NULL), [])
            AS INTEGER[]) AS indicator_ids
FROM kept k
LEFT JOIN cats c ON c.flight_id = k.flight_id
LEFT JOIN vocab v ON v.column_name = c.column_name AND v.value = c.value
GROUP BY k.flight_id, k.split, k.row_id, k.dep_delayed_15min, k.dep_time, k.distance
"""

SPARSE_FEATURE_VECTORS_SQL = f"""
WITH p AS ({PREPARE_CATEGORICAL_SQL}),
size AS (SELECT count(*) AS n FROM ({CATEGORY_VOCABULARY_SQL}))
SELECT flight_id, split, CAST(2 + size.n AS INTEGER) AS size,
       CAST(list_concat([0, 1], list_transform(indicator_ids, lambda i: i + 2)) AS INTEGER[]) AS indices,
       CAST(list_concat([coalesce(CAST(dep_time AS FLOAT), CAST('nan' AS FLOAT)),
                         coalesce(CAST(distance AS FLOAT), CAST('nan' AS FLOAT))],
                        list_transform(indicator_ids, lambda i: CAST(1.0 AS FLOAT))) AS FLOAT[]) AS "values"
FROM p, size
"""
