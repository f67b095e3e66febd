"""Model input and feature preparation for the winner classifier.

The split is a pure function of the set id (a seeded MD5 bucket), so it needs no
join and is identical on any cluster. Feature statistics (means, deviations,
category vocabularies, modes) are aggregates over the training split only; they
are tiny and become literals or label lists inside saveable MLlib stages, so the
fitted preparation travels with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketlab.functions.hashing import DEFAULT_SEED, hash_bucket, split_of_bucket
from bracketlab.functions.parsing import DECIMAL_NUMBER, numeric_or_null
from bracketlab.operators.cleaning import CLEANED_TABLES_CTE
from bracketlab.operators.datasets import matchup_dataset

# Model inputs: two ids read as numbers and three categorical columns.
NUMERIC_FEATURES = ["p1_id", "p2_id"]
CATEGORICAL_FEATURES = ["c1", "c2", "location_names"]
INPUT_COLUMNS = ["p1_id", "p2_id", "c1", "c2", "location_names"]
# Columns of the prepared numbers.
NUMBER_COLUMNS = ["p1_num", "p2_num"]
# Stands in for a missing category during indexing. It sorts after any text a
# category can hold (U+10FFFF is the largest code point), so NULL is placed last.
NULL_TOKEN = "\U0010ffff<null>"


def split_assignment(sets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deterministic 60/20/20 split of set ids: id, bucket, split."""
    bucket = hash_bucket(F.col("id"), seed)
    return sets.select("id", bucket.alias("bucket")).withColumn("split", split_of_bucket(F.col("bucket")))


def model_input_dataset(sets: DataFrame, profiles: DataFrame, min_wins: int = 1000,
                        seed: int = DEFAULT_SEED, raw_sets: DataFrame | None = None) -> DataFrame:
    """Matchup rows with their set id and split (computed from the id, no join)."""
    rows = matchup_dataset(sets, profiles, min_wins, keep_id=True, raw_sets=raw_sets)
    return rows.withColumn("split", split_of_bucket(hash_bucket(F.col("id"), seed)))


def label_column(win: str = "win") -> F.Column:
    """0 for P1 and 1 for P2 (P2 is the positive class)."""
    return F.when(F.col(win) == "P2", 1).otherwise(0)


@dataclass(frozen=True)
class FeatureStats:
    """Training-split statistics behind the features."""

    means: dict
    stds: dict
    vocab: dict  # column -> labels in code-point order, NULL_TOKEN last when present

    def numeric_sql(self) -> str:
        """A SQL statement that reads, imputes and standardises the numeric ids."""
        parts = []
        for c in NUMERIC_FEATURES:
            number = f"CASE WHEN {c} RLIKE r'{DECIMAL_NUMBER}' THEN try_cast({c} AS DOUBLE) END"
            raw = f"CASE WHEN abs({number}) < CAST('Infinity' AS DOUBLE) THEN {number} END"
            mean = f"CAST('{float(self.means[c])!r}' AS DOUBLE)"
            std = f"CAST('{float(self.stds[c])!r}' AS DOUBLE)"
            parts.append(f"(coalesce({raw}, {mean}) - {mean}) / {std} AS {c[:2]}_num")
        cats = [f"coalesce({c}, '{NULL_TOKEN}') AS {c}__cat" for c in CATEGORICAL_FEATURES]
        return "SELECT *, " + ", ".join(parts + cats) + " FROM __THIS__"


def fit_feature_stats(train: DataFrame) -> FeatureStats:
    """Means and population deviations of the imputed ids and the category
    vocabularies, from training rows only.

    Imputing with the mean leaves the mean unchanged and scales the population
    variance by (non-missing / all); both come from one aggregate.
    """
    aggs = []
    for c in NUMERIC_FEATURES:
        v = numeric_or_null(F.col(c))
        aggs += [F.avg(v).alias(f"{c}_mean"), F.var_pop(v).alias(f"{c}_var"),
                 F.count(v).alias(f"{c}_n")]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    row = train.agg(*aggs).first()
    means, stds = {}, {}
    for c in NUMERIC_FEATURES:
        mean = row[f"{c}_mean"] if row[f"{c}_mean"] is not None else 0.0
        var = (row[f"{c}_var"] or 0.0) * (row[f"{c}_n"] / row["rows"]) if row["rows"] else 0.0
        std = var ** 0.5
        means[c], stds[c] = mean, (std if std > 0 else 1.0)
    # One distinct pass over (column, value) pairs gives all three vocabularies.
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.coalesce(F.col(c), F.lit(NULL_TOKEN)).alias("v"))
        for c in CATEGORICAL_FEATURES])).alias("p")).select("p.col", "p.v").distinct()
    vocab = {c: [] for c in CATEGORICAL_FEATURES}
    for r in pairs.orderBy("col", "v").collect():
        vocab[r["col"]].append(r["v"])
    return FeatureStats(means, stds, vocab)


def feature_stages(stats: FeatureStats, one_hot: bool = True) -> list:
    """Fitted, saveable stages turning the five inputs into ``features``."""
    stages = [SQLTransformer(statement=stats.numeric_sql())]
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexerModel.from_labels(
            stats.vocab[c], inputCol=f"{c}__cat", outputCol=f"{c}__idx", handleInvalid="keep"))
    idx_cols = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    if one_hot:
        # dropLast removes the slot of the unseen bucket, so unseen values encode as zeros.
        vec_cols = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True))
        assembled = NUMBER_COLUMNS + vec_cols
    else:
        assembled = NUMBER_COLUMNS + idx_cols
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep"))
    return stages


def fit_preparation(train: DataFrame) -> PipelineModel:
    """Fit the feature preparation on training rows; returns a saveable PipelineModel."""
    return Pipeline(stages=feature_stages(fit_feature_stats(train))).fit(train)


def category_sizes(preparation: PipelineModel) -> dict[str, int]:
    """The columns of category positions, with the number of training values that each has."""
    return {stage.getOutputCol(): len(stage.labels) for stage in preparation.stages if isinstance(stage, StringIndexerModel)}


def feature_matrix(inputs: DataFrame) -> DataFrame:
    """Label, scaled numeric ids and category positions, fitted on the training split.

    Category positions follow code-point order of the training values, with NULL
    as its own last category; a value never seen in training gives NULL.
    """
    stats = fit_feature_stats(inputs.where(F.col("split") == "train"))
    stages = feature_stages(stats, one_hot=False)[:-1]
    out = inputs
    for stage in stages:
        out = stage.transform(out)
    cols = [F.col("id"), F.col("split"), label_column().cast("int").alias("label"),
            F.col("p1_num"), F.col("p2_num")]
    for c, name in zip(CATEGORICAL_FEATURES, ["c1_index", "c2_index", "loc_index"]):
        size = len(stats.vocab[c])
        idx = F.col(f"{c}__idx")
        cols.append(F.when(idx < size, idx.cast("int")).alias(name))
    return out.select(*cols)


def mode_imputed_features(inputs: DataFrame) -> DataFrame:
    """Missing categories replaced by the most frequent training value (ties to the
    smallest in code-point order)."""
    train = inputs.where(F.col("split") == "train")
    modes = train.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in CATEGORICAL_FEATURES]).first()
    return inputs.select("id", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c)
                                 for c in CATEGORICAL_FEATURES])


# Reference SQL (DuckDB dialect) at the default parameters (min_wins 1000, seed
# 606161690); see ``cleaning.CLEANED_TABLES_CTE``.
MODEL_INPUT_CTE = CLEANED_TABLES_CTE + """
, bucketed AS (
  SELECT *, CAST(CAST('0x' || substr(md5('606161690:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100
                 AS INTEGER) AS bucket
  FROM clean_sets
), model_input AS (
  SELECT s.id, s.p1_id, s.p2_id, a.character AS c1, b.character AS c2, s.location_names,
         CASE WHEN s.winner_id = s.p1_id THEN 'P1' ELSE 'P2' END AS win,
         CASE WHEN s.bucket < 60 THEN 'train' WHEN s.bucket < 80 THEN 'val' ELSE 'test' END AS split
  FROM bucketed s
  JOIN profiles a ON a.player_id = s.p1_id
  JOIN profiles b ON b.player_id = s.p2_id
  WHERE s.winner_id IN (SELECT winner_id FROM count_wins WHERE winner_id IS NOT NULL AND wins >= 1000)
)
"""

SPLIT_ASSIGNMENT_SQL = MODEL_INPUT_CTE + """
SELECT id, bucket, CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'val' ELSE 'test' END AS split
FROM bucketed
"""

MODEL_INPUT_DATASET_SQL = MODEL_INPUT_CTE + "SELECT * FROM model_input"

MODE_IMPUTED_FEATURES_SQL = MODEL_INPUT_CTE + """
, modes AS (
  SELECT (SELECT c1 FROM model_input WHERE split = 'train' AND c1 IS NOT NULL
          GROUP BY c1 ORDER BY count(*) DESC, c1 LIMIT 1) AS m1,
         (SELECT c2 FROM model_input WHERE split = 'train' AND c2 IS NOT NULL
          GROUP BY c2 ORDER BY count(*) DESC, c2 LIMIT 1) AS m2,
         (SELECT location_names FROM model_input WHERE split = 'train' AND location_names IS NOT NULL
          GROUP BY location_names ORDER BY count(*) DESC, location_names LIMIT 1) AS ml
)
SELECT id, coalesce(c1, m1) AS c1, coalesce(c2, m2) AS c2, coalesce(location_names, ml) AS location_names
FROM model_input, modes
"""

FEATURE_MATRIX_SQL = MODEL_INPUT_CTE + """
, nums AS (
  SELECT *, CASE WHEN isfinite(TRY_CAST(p1_id AS DOUBLE)) THEN TRY_CAST(p1_id AS DOUBLE) END AS x1,
            CASE WHEN isfinite(TRY_CAST(p2_id AS DOUBLE)) THEN TRY_CAST(p2_id AS DOUBLE) END AS x2
  FROM model_input
), means AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2 FROM nums WHERE split = 'train'
), stds AS (
  SELECT coalesce(nullif(stddev_pop(coalesce(x1, m1)), 0), 1) AS s1,
         coalesce(nullif(stddev_pop(coalesce(x2, m2)), 0), 1) AS s2
  FROM nums, means WHERE split = 'train'
), v1 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v IS NULL, v) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT c1 AS v FROM model_input WHERE split = 'train')
), v2 AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v IS NULL, v) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT c2 AS v FROM model_input WHERE split = 'train')
), vl AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v IS NULL, v) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT location_names AS v FROM model_input WHERE split = 'train')
)
SELECT n.id, n.split, CASE WHEN n.win = 'P2' THEN 1 ELSE 0 END AS label,
       (coalesce(n.x1, m1) - m1) / s1 AS p1_num, (coalesce(n.x2, m2) - m2) / s2 AS p2_num,
       v1.i AS c1_index, v2.i AS c2_index, vl.i AS loc_index
FROM nums n CROSS JOIN means CROSS JOIN stds
LEFT JOIN v1 ON v1.v IS NOT DISTINCT FROM n.c1
LEFT JOIN v2 ON v2.v IS NOT DISTINCT FROM n.c2
LEFT JOIN vl ON vl.v IS NOT DISTINCT FROM n.location_names
"""
