"""Display-ad impression jobs: vocabularies, scaling, encoding, export and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.hashing import u01
from sparkrec.functions.ranking import global_rank
from sparkrec.operators import cleaning, encoding, metrics, splits
from sparkrec.plans.common import CATEGORIES, COUNTERS, IMPRESSIONS_SQL, impressions
from sparkrec.session import work_path, write_table
from sparkrec.sources.files import libsvm_line


def ctr_frequency_vocab(spark: SparkSession, data_dir: str, cutoff: int = 150) -> DataFrame:
    """Per categorical field, ids 1, 2, ... for values seen at least 150 times,
    by count descending then value; every other value maps to 0."""
    imps = impressions(spark, data_dir, CATEGORIES)
    return encoding.frequency_vocab(imps, CATEGORIES, cutoff).select(
        "field", "value", F.col("feature_id").cast("int"), "count")


def _unpivot_sql(cols, value_type="VARCHAR"):
    parts = [f"SELECT imp_id, label, '{c}' AS field, {j} AS fi, CAST({c} AS {value_type}) AS value FROM imps"
             for j, c in enumerate(cols)]
    return "\n  UNION ALL ".join(parts)


CTR_FREQUENCY_VOCAB_SQL = "WITH" + IMPRESSIONS_SQL + f""",
long AS ({_unpivot_sql(CATEGORIES)}),
cnt AS (SELECT field, value, count(*) AS count FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2)
SELECT field, value,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value) AS INT) AS feature_id, count
FROM cnt WHERE count >= 150
"""


def ctr_rare_bucket_vocab(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Field-aware ids: values seen at least 10 times get their own id, rarer
    values share one rare id per field; one global id space from 0."""
    imps = impressions(spark, data_dir, CATEGORIES)
    return encoding.rare_bucket_vocab(imps, CATEGORIES, min_count)


CTR_RARE_BUCKET_VOCAB_SQL = "WITH" + IMPRESSIONS_SQL + f""",
long AS ({_unpivot_sql(CATEGORIES)}),
cnt AS (SELECT field, fi, value, count(*) AS count FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2, 3),
fields AS (SELECT DISTINCT field, fi FROM long),
nf AS (SELECT f.fi, count(c.value) AS n FROM fields f LEFT JOIN cnt c ON c.fi = f.fi AND c.count >= 10 GROUP BY 1),
base AS (SELECT fi, CAST(coalesce(sum(n) OVER (ORDER BY fi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                         + fi AS BIGINT) AS start, n FROM nf),
freq AS (SELECT c.field, c.value,
                CAST(b.start + row_number() OVER (PARTITION BY c.fi ORDER BY c.value) - 1 AS INT) AS feature_id,
                c.count, false AS rare
         FROM cnt c JOIN base b USING (fi) WHERE c.count >= 10),
rare AS (SELECT c.field, c.value, CAST(b.start + b.n AS INT) AS feature_id, c.count, true AS rare
         FROM cnt c JOIN base b USING (fi) WHERE c.count < 10)
SELECT * FROM freq UNION ALL SELECT * FROM rare
"""


def ctr_counter_caps(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Approximate 95th percentile of each counter (rank error below 1e-4 n),
    with exact count, minimum and maximum."""
    imps = impressions(spark, data_dir, COUNTERS)
    return encoding.approx_caps(imps, COUNTERS, q).select("field", "n", "min", "max", "cap")


def ctr_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters min-max scaled to four decimals; a constant column gives 1.0."""
    imps = impressions(spark, data_dir, ["label", *COUNTERS]).persist()
    stats = encoding.minmax_stats(imps, COUNTERS)
    cols = [encoding.minmax_scaled(c, *stats[c]).alias(f"s{c[1:]}") for c in COUNTERS]
    return imps.select("imp_id", "label", *cols)


CTR_MINMAX_SCALE_SQL = "WITH" + IMPRESSIONS_SQL + ",\nst AS (SELECT " + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in COUNTERS) + " FROM imps)\nSELECT imp_id, label, " + ", ".join(
    f"CASE WHEN {c}_hi = {c}_lo THEN (CASE WHEN {c} IS NOT NULL THEN 1.0 END) "
    f"ELSE round_even(({c} - {c}_lo) / ({c}_hi - {c}_lo)::DOUBLE, 4) END AS s{c[1:]}" for c in COUNTERS
) + "\nFROM imps, st\n"


# ---------------------------------------------------------------- LIBSVM export

#: Vocabularies of up to this many values are sent to every executor.
SENT_VALUES = 2_000_000


class ImpressionEncoder:
    """Fitted impression encoder: counter scaling statistics and the frequency vocabulary.

    Numeric field j (i1..i13) has feature id j and value (min(x, cap) - min) /
    (cap - min), with min and cap the column minimum and exact nearest-rank
    95th percentile (null gives 0, a zero range gives 0).  Categorical field f
    owns the id block after the previous fields; its first id is reserved for
    unseen values and kept values follow in frequency-vocabulary order.
    """

    def __init__(self, spark: SparkSession, stats: dict, vocab: DataFrame, sizes: dict):
        self.spark, self.stats, self.vocab, self.sizes = spark, stats, vocab, sizes
        self.bases, nxt = {}, len(COUNTERS) + 1
        for j in range(len(CATEGORIES)):
            self.bases[j] = nxt
            nxt += 1 + sizes.get(j, 0)
        self.base_map = F.create_map(*[x for j in range(len(CATEGORIES))
                                       for x in (F.lit(j), F.lit(self.bases[j]))])

    @classmethod
    def fit(cls, imps: DataFrame, cutoff: int = 150, q: float = 0.95) -> "ImpressionEncoder":
        caps = encoding.nearest_rank_quantiles(imps, COUNTERS, q).collect()
        stats = {COUNTERS[r["field_index"]]: (r["min"], r["cap"]) for r in caps}
        vocab = encoding.frequency_vocab(imps, CATEGORIES, cutoff).persist()
        sizes = {r["field_index"]: r["n"] for r in
                 vocab.groupBy("field_index").agg(F.count(F.lit(1)).alias("n")).collect()}
        return cls(imps.sparkSession, stats, vocab, sizes)

    def save(self, path: str) -> None:
        """Store the vocabulary and the scaling statistics in the new folder ``path``."""
        write_table(self.vocab, f"{path}/vocab")
        write_table(self.scaling(), f"{path}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImpressionEncoder":
        """The encoder that ``save`` stored."""
        vocab = spark.read.parquet(f"{path}/vocab")
        stats = {r["field"]: (r["min"], r["cap"]) for r in spark.read.parquet(f"{path}/scaling").collect()}
        sizes = {r["field_index"]: r["n"] for r in
                 vocab.groupBy("field_index").agg(F.count(F.lit(1)).alias("n")).collect()}
        return cls(spark, stats, vocab, sizes)

    def feature_map(self) -> DataFrame:
        """(feature_id, field, value): counters, reserved unseen ids and kept values."""
        spark = self.spark
        fmap = self.vocab.select(
            (F.element_at(self.base_map, F.col("field_index")) + F.col("feature_id")).cast("long")
            .alias("feature_id"), "field", "value")
        reserved = spark.createDataFrame([(self.bases[j], c, None) for j, c in enumerate(CATEGORIES)],
                                         "feature_id long, field string, value string")
        numeric = spark.createDataFrame([(j + 1, c, None) for j, c in enumerate(COUNTERS)],
                                        "feature_id long, field string, value string")
        return numeric.unionByName(reserved).unionByName(fmap)

    def scaling(self) -> DataFrame:
        st = self.stats
        return self.spark.createDataFrame(
            [(c, float(st[c][0]) if c in st else None, float(st[c][1]) if c in st else None) for c in COUNTERS],
            "field string, min double, cap double")

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the feature id of each categorical field's value as ``_f0``, ``_f1``, ...; null where absent.

        A vocabulary that fits in memory is sent to the rows, so they are not shuffled."""
        if sum(self.sizes.values()) <= SENT_VALUES:
            for j, c in enumerate(CATEGORIES):
                known = self.vocab.where(F.col("field_index") == j).select(F.col("value").alias("_value"), F.col("feature_id").alias("_v"))
                fid = F.when(encoding.present(c), (F.lit(self.bases[j]) + F.coalesce("_v", F.lit(0))).cast("long"))
                rows = (rows.join(F.broadcast(known), F.col(c) == F.col("_value"), "left")
                            .withColumn(f"_f{j}", fid).drop(c, "_value", "_v"))
            return rows
        # unpivot, look up the vocabulary id, regroup per impression into one column per field
        long = (encoding.unpivot(rows, ["imp_id"], CATEGORIES, with_index=True)
                .where(encoding.present("value")))
        ids = (long.join(self.vocab.select("field_index", "value", F.col("feature_id").alias("_v")),
                         ["field_index", "value"], "left")
                   .select("imp_id", "field_index",
                           (F.element_at(self.base_map, F.col("field_index")) + F.coalesce("_v", F.lit(0)))
                           .cast("long").alias("fid")))
        cat = ids.groupBy("imp_id").agg(*[F.max(F.when(F.col("field_index") == j, F.col("fid"))).alias(f"_f{j}")
                                          for j in range(len(CATEGORIES))])
        return rows.join(cat, "imp_id", "left")

    def transform(self, imps: DataFrame, train_fraction: float = 0.9, seed: int = 42) -> DataFrame:
        """imp_id, label, split, feat_ids and feat_vals in field order, and
        ``field_slots``, each categorical field's position inside its block
        (0 unseen, n + 1 absent); ``missing`` tells which counters are null."""
        n_cat = len(CATEGORIES)
        num_vals = F.array(*[encoding.clipped_scaled(c, *self.stats.get(c, (None, None))) for c in COUNTERS])
        num_ids = F.array(*[F.lit(j + 1).cast("long") for j in range(len(COUNTERS))])
        missing = F.array(*[F.col(c).isNull() for c in COUNTERS])
        rows = self._with_ids(imps.select("imp_id", "label", *CATEGORIES, missing.alias("missing"), num_ids.alias("_nid"),
                                          num_vals.alias("_nval")))
        cat_ids = F.filter(F.array(*[F.col(f"_f{j}") for j in range(n_cat)]), lambda x: x.isNotNull())
        slots = F.array(*[F.coalesce((F.col(f"_f{j}") - F.lit(self.bases[j])).cast("int"),
                                     F.lit(self.sizes.get(j, 0) + 1)) for j in range(n_cat)])
        return rows.select(
            "imp_id", "label",
            F.when(u01(seed, "imp_id") < train_fraction, F.lit("train")).otherwise(F.lit("validation"))
            .alias("split"),
            F.concat("_nid", cat_ids).alias("feat_ids"),
            F.concat("_nval", F.array_repeat(F.lit(1.0), F.size(cat_ids))).alias("feat_vals"),
            slots.alias("field_slots"), "missing")

    def vocab_size(self) -> int:
        """Number of feature ids (0 unused, counters 1..13, then the field blocks)."""
        last = len(CATEGORIES) - 1
        return self.bases[last] + 1 + self.sizes.get(last, 0)

    def field_arrays(self, rows: DataFrame) -> DataFrame:
        """``key``, ``labels``, and ``ids`` and ``vals`` with one entry per field, counters first.

        A missing counter or category has an id of its own, after all others, with value 1."""
        end, n = self.vocab_size(), len(COUNTERS)
        ids = [F.when(F.col("missing")[j], end + j).otherwise(j + 1) for j in range(n)]
        vals = [F.when(F.col("missing")[j], 1.0).otherwise(F.col("feat_vals")[j]) for j in range(n)]
        for j in range(len(CATEGORIES)):
            slot = F.col("field_slots")[j]
            ids.append(F.when(slot <= self.sizes.get(j, 0), slot + self.bases[j]).otherwise(end + n + j))
            vals.append(F.lit(1.0))
        return rows.select(F.col("imp_id").alias("key"), F.array(F.col("label").cast("double")).alias("labels"),
                           F.array(*ids).cast("array<bigint>").alias("ids"), F.array(*vals).alias("vals"))


def encode_impressions(spark: SparkSession, data_dir: str, cutoff: int = 150,
                       q: float = 0.95, train_fraction: float = 0.9, seed: int = 42):
    """Fit the impression encoder on deduplicated impressions and encode them.

    Returns (rows, feature_map, scaling); see ``ImpressionEncoder``.
    """
    # deduplicated once: the encoder reads it for caps, vocabulary and both encoding branches
    imps = impressions(spark, data_dir, ["label", *COUNTERS, *CATEGORIES]).persist()
    enc = ImpressionEncoder.fit(imps, cutoff, q)
    return enc.transform(imps, train_fraction, seed), enc.feature_map(), enc.scaling()


def ctr_libsvm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impressions as LIBSVM text rows split 90/10 into train and validation
    folders, with the feature map and the scaling statistics written beside them."""
    rows, feature_map, scaling = encode_impressions(spark, data_dir)
    out = rows.select("imp_id", "split", libsvm_line().alias("line"))
    base = out_dir or work_path(spark, "ctr_libsvm")
    if base:
        stored = write_table(out, f"{base}/rows")
        for s in ("train", "validation"):
            stored.where(F.col("split") == s).select("line").write.mode("errorifexists").text(f"{base}/{s}")
        write_table(feature_map, f"{base}/feature_map")
        write_table(scaling, f"{base}/scaling")
        return stored
    return out


def training_shards_export(spark: SparkSession, data_dir: str, shards: int = 10,
                           out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Encoded impressions dealt to 10 near-equal shards per split and written as
    compressed Parquet, one folder per split with one file per shard."""
    rows, _, _ = encode_impressions(spark, data_dir)
    ranked = global_rank(rows.withColumn("_u", u01(seed, "imp_id")),
                         [F.col("_u").asc(), F.col("imp_id").asc()], group_cols=["split"], rank_col="_pos")
    out = ranked.select("imp_id", "split", F.pmod("_pos", F.lit(shards)).cast("int").alias("shard"),
                        "feat_ids", "feat_vals", "label")
    base = out_dir or work_path(spark, "training_shards")
    if base:
        stored = write_table(out, f"{base}/rows")
        for s in ("train", "validation"):
            # more ranges than shards, so that no task gets two shards
            (stored.where(F.col("split") == s).drop("split")
                   .repartitionByRange(4 * shards, "shard").sortWithinPartitions("shard")
                   .write.mode("errorifexists").option("compression", "zstd")
                   .partitionBy("shard").parquet(f"{base}/{s}"))
        return stored
    return out


# ---------------------------------------------------------------- screens and summaries

def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Impressions dealt to 3 folds within each label in a seeded shuffled order."""
    imps = impressions(spark, data_dir, ["label"])
    return splits.stratified_folds(imps, "imp_id", "label", k, seed).select("imp_id", "label", "fold")


def counter_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each counter alone as a click score, ties counting half."""
    imps = impressions(spark, data_dir, ["label", *COUNTERS])
    long = encoding.unpivot(imps, ["label"], COUNTERS, value_type="double").where(F.col("value").isNotNull())
    auc = metrics.roc_auc(long, label="label", score="value", by=["field"])
    fields = spark.createDataFrame([(c,) for c in COUNTERS], "field string")
    return fields.join(auc, "field", "left").select(
        "field", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "auc")


COUNTER_AUC_SCREEN_SQL = "WITH" + IMPRESSIONS_SQL + f""",
long AS ({_unpivot_sql(COUNTERS, "DOUBLE")}),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
pos AS (SELECT field, value FROM v WHERE label = 1),
neg AS (SELECT field, value FROM v WHERE label = 0),
cred AS (
  SELECT p.field, sum(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0 END) AS c
  FROM pos p JOIN neg n USING (field) GROUP BY 1),
cnt AS (SELECT field, count(*) AS n, sum(label) AS positives FROM v GROUP BY 1)
SELECT f.field, coalesce(cnt.n, 0) AS n, coalesce(cnt.positives, 0)::BIGINT AS positives,
       CASE WHEN cnt.positives > 0 AND cnt.n - cnt.positives > 0
            THEN cred.c / (cnt.positives * (cnt.n - cnt.positives))::DOUBLE END AS auc
FROM (SELECT DISTINCT field FROM long) f LEFT JOIN cnt USING (field) LEFT JOIN cred USING (field)
"""


def hourly_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per UTC hour of day."""
    imps = impressions(spark, data_dir, ["ts", "label"])
    return (imps.groupBy(F.hour("ts").alias("hour"))
                .agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("long").alias("clicks"))
                .withColumn("ctr", F.col("clicks") / F.col("impressions")))


HOURLY_CTR_SQL = "WITH" + IMPRESSIONS_SQL + """
SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS impressions, sum(label)::BIGINT AS clicks,
       sum(label) / count(*) AS ctr
FROM imps GROUP BY 1
"""


def impression_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counters and missing (null or empty) categories per impression."""
    imps = impressions(spark, data_dir, [*COUNTERS, *CATEGORIES])
    return imps.select("imp_id", cleaning.missing_count(COUNTERS).alias("missing_counters"),
                       cleaning.missing_count(CATEGORIES, empty_is_missing=True).alias("missing_categories"))


IMPRESSION_MISSING_COUNTS_SQL = "WITH" + IMPRESSIONS_SQL + "\nSELECT imp_id, CAST(" + " + ".join(
    f"({c} IS NULL)::INT" for c in COUNTERS) + " AS INT) AS missing_counters, CAST(" + " + ".join(
    f"({c} IS NULL OR {c} = '')::INT" for c in CATEGORIES) + " AS INT) AS missing_categories\nFROM imps\n"


def user_ctr_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, click-through rate and share of all impressions per user."""
    imps = impressions(spark, data_dir, ["user_id", "label"])
    per = imps.groupBy("user_id").agg(F.count(F.lit(1)).alias("impressions"),
                                      F.sum("label").cast("long").alias("clicks"))
    total = per.agg(F.sum("impressions")).first()[0] or 0
    return per.select("user_id", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"),
                      (F.col("impressions") / F.lit(float(total))).alias("share"))


USER_CTR_PROFILE_SQL = "WITH" + IMPRESSIONS_SQL + """
SELECT user_id, count(*) AS impressions, sum(label)::BIGINT AS clicks, sum(label) / count(*) AS ctr,
       count(*) / sum(count(*)) OVER () AS share
FROM imps GROUP BY 1
"""


# categorical columns and conjunctions hashed for the wide part of a linear model
CENSUS_WIDE = [["education"], ["class_of_worker"], ["marital_stat"], ["race"], ["sex"], ["country_of_birth"],
               ["education", "class_of_worker"], ["race", "sex", "marital_stat"]]
IMPRESSION_WIDE = [[c] for c in CATEGORIES] + [["c1", "c2"], ["c3", "c4"], ["c5", "c6", "c7"]]


def hashed_feature_crosses(spark: SparkSession, data_dir: str, buckets: int = 1000) -> DataFrame:
    """Hash buckets (of 1000) of categorical values and of two- and three-field
    conjunctions, for census people and for impressions, in long form."""
    from sparkrec.sources.tables import load_table

    census = load_table(spark, data_dir, "census_people")
    ccols = sorted({c for g in CENSUS_WIDE for c in g})
    census = census.select("person_id", *[cleaning.trim_unknown(c).alias(c) for c in ccols])
    cen = census.select(F.lit("census_people").alias("source"), F.col("person_id").alias("row_id"),
                        F.explode(F.array(*[F.struct(F.lit("_x_".join(g)).alias("feature"),
                                                     encoding.hash_feature(g, buckets).alias("bucket"))
                                            for g in CENSUS_WIDE])).alias("_f"))
    imps = impressions(spark, data_dir, CATEGORIES)
    imp = imps.select(F.lit("ad_impressions").alias("source"), F.col("imp_id").alias("row_id"),
                      F.explode(F.array(*[F.struct(F.lit("_x_".join(g)).alias("feature"),
                                                   encoding.hash_feature(g, buckets).alias("bucket"))
                                          for g in IMPRESSION_WIDE])).alias("_f"))
    return cen.unionByName(imp).select("source", "row_id", F.col("_f.feature").alias("feature"),
                                       F.col("_f.bucket").alias("bucket"))
