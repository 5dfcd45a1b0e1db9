"""Encode the feature table for training: podium labels, season-based splits and one-hot encoded categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.functions.labels import LATER, TRAIN, VALIDATION, podium_label, split_of
from raceline.learning.features import (
    NUMERIC_FEATURES,
    CATEGORY_INDEX_COLUMNS,
    INDEX_COLUMNS,
    FeatureSpace,
    one_hot_feature_name,
)
from raceline.operators.ordered import Ordering, add_row_numbers
from raceline.plans.features.table import (
    IDENTIFIER_COLUMNS,
    build_categorical_features,
    feature_rows,
)
from raceline.session import create_local_dataframe
from raceline.settings import VALIDATION_SEASON
from raceline.sources.storage import (
    materialize,
    resolve_output_dir,
    store,
    store_partitioned,
)
from raceline.sources.tables import Tables

ENCODED_COLUMNS = (
    "result_id",
    "race_id",
    "series_id",
    "driver_id",
    "driver_code",
    "split",
    "label",
    *NUMERIC_FEATURES,
    *INDEX_COLUMNS,
)
# Written alongside the encoded columns, for models that do their own encoding and for the correlation report.
UNENCODED_COLUMNS = ("final_position", *CATEGORY_INDEX_COLUMNS)

MAX_COLLECTED_CATEGORIES = 10_000


@dataclass(frozen=True)
class ModellingSets:
    """The `features` with labels and splits, their category `vocabulary`, and the full encoded dataset in `rows`.

    The encoding is sparse: each row stores the indices of its three active indicators, not one column per indicator.
    """

    features: DataFrame
    vocabulary: DataFrame
    rows: DataFrame

    @classmethod
    def encode(cls, features_df: DataFrame) -> "ModellingSets":
        """Label, split and encode a feature table, fitting the vocabulary on all of its seasons."""
        labelled_df = with_split_and_label(features_df)
        vocabulary_df = fit_vocabulary(labelled_df)
        return cls(
            labelled_df,
            vocabulary_df,
            with_category_indices(labelled_df, vocabulary_df),
        )

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        data_dir: str,
        keep: Sequence[str] = IDENTIFIER_COLUMNS,
    ) -> "ModellingSets":
        """Build the datasets from the tables in `data_dir`, retaining only the `IDENTIFIER_COLUMNS` in `keep`."""
        unused_cols = [name for name in IDENTIFIER_COLUMNS if name not in keep]
        return cls.encode(feature_rows(Tables(spark, data_dir), unread=unused_cols))

    @classmethod
    def read(cls, spark: SparkSession, output_dir: str) -> "ModellingSets":
        """Load the datasets that `write` saved under `output_dir`."""
        encoded_df = spark.read.parquet(f"{output_dir}/sets")
        return cls(
            encoded_df, spark.read.parquet(f"{output_dir}/vocabulary"), encoded_df
        )

    def write(self, output_dir: str) -> DataFrame:
        """Write `vocabulary`, `feature_names` and `sets` (the encoded rows, partitioned by split). Returns `sets`."""
        store(self.vocabulary, f"{output_dir}/vocabulary")
        store(self.feature_names.orderBy("slot"), f"{output_dir}/feature_names")
        output_df = self.rows.select(
            *ENCODED_COLUMNS,
            F.lit(self.feature_count).alias("feature_count"),
            *UNENCODED_COLUMNS,
        )
        return store_partitioned(
            output_df, f"{output_dir}/sets", "split", len((TRAIN, VALIDATION, LATER))
        )

    @property
    def train(self) -> DataFrame:
        """The training split, including unlabelled rows."""
        return self.rows.where(F.col("split") == TRAIN)

    @property
    def validation(self) -> DataFrame:
        """The validation split."""
        return self.rows.where(F.col("split") == VALIDATION)

    @cached_property
    def feature_names(self) -> DataFrame:
        """The `slot`, `feature` and `source_column` of each numeric and one-hot feature."""
        numeric_rows = [
            (index, name, name) for index, name in enumerate(NUMERIC_FEATURES)
        ]
        numeric_df = create_local_dataframe(
            self.features.sparkSession,
            numeric_rows,
            "slot int, feature string, source_column string",
        )
        return numeric_df.unionByName(self.vocabulary.select(*numeric_df.columns))

    @cached_property
    def feature_count(self) -> int:
        """The total number of numeric and one-hot features."""
        return len(NUMERIC_FEATURES) + self.vocabulary.count()

    @cached_property
    def space(self) -> FeatureSpace:
        """The vocabulary as the `FeatureSpace` used by models."""
        return FeatureSpace.of(self.vocabulary)


def with_split_and_label(features_df: DataFrame) -> DataFrame:
    """Add the `split` and `label` columns to a feature table."""
    return features_df.withColumns(
        {
            "split": split_of(F.col("season")),
            "label": podium_label(F.col("final_position")),
        }
    )


def fit_vocabulary(
    df: DataFrame,
    first_slot: int = len(NUMERIC_FEATURES),
    max_collected: int = MAX_COLLECTED_CATEGORIES,
) -> DataFrame:
    """Index the distinct categories, ordered by column and then code point, and count their rows per split.

    Up to `max_collected` categories are indexed on the driver and returned as a local DataFrame. Larger vocabularies
    are indexed on the cluster and materialized.
    """
    count_col_to_split = {
        "train_rows": TRAIN,
        "validation_rows": VALIDATION,
        "later_rows": LATER,
    }
    source_column = F.lit(list(CATEGORY_INDEX_COLUMNS))[F.col("column_no")]
    categories_df = (
        df.select(
            split_of(F.col("season")).alias("split"),
            F.posexplode(F.array(*CATEGORY_INDEX_COLUMNS)),
        )
        .toDF("split", "column_no", "category")
        .where(F.col("category").isNotNull())
        .groupBy("column_no", "category")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(name)
                for name, split in count_col_to_split.items()
            )
        )
    )
    collected_rows = sorted(categories_df.take(max_collected + 1))
    if len(collected_rows) <= max_collected:
        numbered_rows = [
            (*row, row_no) for row_no, row in enumerate(collected_rows, start=1)
        ]
        numbered_df = create_local_dataframe(
            df.sparkSession,
            numbered_rows,
            f"{categories_df.schema.toDDL()}, row_no bigint",
        )
    else:
        materialized_df = materialize(categories_df, "categories")
        numbered_df = materialize(
            add_row_numbers(
                materialized_df,
                Ordering.balanced(materialized_df, ["column_no", "category"]),
            ),
            "vocabulary",
        )
    return numbered_df.select(
        source_column.alias("source_column"),
        "category",
        one_hot_feature_name(source_column, F.col("category")).alias("feature"),
        (F.col("row_no") + (first_slot - 1)).cast("int").alias("slot"),
        *count_col_to_split,
    )


def broadcast_if_small(lookup_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Broadcast a lookup table with a few rows per category if the vocabulary is local rather than file-backed."""
    return lookup_df if vocabulary_df.inputFiles() else F.broadcast(lookup_df)


def with_category_indices(df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add the feature index for each of the three categorical columns. Null or unknown categories get a null index."""
    indices_df = broadcast_if_small(
        vocabulary_df.select("feature", "slot"), vocabulary_df
    )
    for category_col, index_col in CATEGORY_INDEX_COLUMNS.items():
        keyed_df = df.withColumn(
            "feature", one_hot_feature_name(F.lit(category_col), F.col(category_col))
        )
        df = keyed_df.join(indices_df, "feature", "left").select(
            *df.columns, F.col("slot").alias(index_col)
        )
    return df


def modelling_sets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode the feature table for training and write it partitioned by split, along with the ordered feature names.

    Twelve numeric features come first, followed by one indicator per constructor, race name and weather description.
    """
    return (
        ModellingSets.build(spark, data_dir)
        .write(resolve_output_dir(spark, output_dir))
        .drop(*UNENCODED_COLUMNS)
    )


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot vocabulary with row counts per split, to show rare categories and those unseen in training."""
    vocabulary_df = fit_vocabulary(build_categorical_features(Tables(spark, data_dir)))
    return store(vocabulary_df, f"{resolve_output_dir(spark, output_dir)}/vocabulary")


def one_hot_by_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all seasons with a vocabulary fitted on the training split, so later data cannot change it.

    `ones` lists the indices of a row's active indicators, and `unseen` counts its out-of-vocabulary values.
    """
    features_df = build_categorical_features(Tables(spark, data_dir))
    vocabulary_df = fit_vocabulary(
        features_df.where(F.col("season") < VALIDATION_SEASON), first_slot=0
    )
    unseen_count = sum(
        (F.col(category_col).isNotNull() & F.isnull(index_col)).cast("int")
        for category_col, index_col in CATEGORY_INDEX_COLUMNS.items()
    )
    return with_category_indices(features_df, vocabulary_df).select(
        "result_id",
        "season",
        F.lit(vocabulary_df.count()).alias("width"),
        F.array_compact(F.array(*INDEX_COLUMNS)).alias("ones"),
        unseen_count.alias("unseen"),
    )


def to_wide_format(datasets: ModellingSets) -> DataFrame:
    """Return the encoded rows with one 0/1 column per indicator, named `<column>_<category>`.

    Column names are case-insensitive in Spark and most table formats, so a name that differs from an earlier one only
    by case is suffixed with its feature index, as in `race_name_QX Grand Prix#57`.
    """
    used_names, indicators = set(), []
    for index, (category_col, name) in enumerate(
        datasets.space.indicators, start=len(NUMERIC_FEATURES)
    ):
        while name.casefold() in used_names:
            name = f"{name}#{index}"
        used_names.add(name.casefold())
        indicators.append(
            F.expr(
                f"tinyint({CATEGORY_INDEX_COLUMNS[category_col]} <=> {index})"
            ).alias(name)
        )
    return datasets.rows.select(
        "result_id",
        "driver_code",
        "split",
        "final_position",
        "label",
        *NUMERIC_FEATURES,
        *indicators,
    )


def one_hot_wide_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded table to `wide_features`, with one 0/1 column per category, for tools that need dense input."""
    datasets = ModellingSets.build(spark, data_dir, keep=["result_id", "driver_code"])
    return store(
        to_wide_format(datasets),
        f"{resolve_output_dir(spark, output_dir)}/wide_features",
    )
