"""Corpus processing jobs. Each runs one operator with its default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raceline.llm.chat import expand_conversations
from raceline.llm.decontamination import contamination_report
from raceline.llm.jaccard import jaccard_groups
from raceline.llm.language_model import score_texts
from raceline.llm.licences import scan_licences
from raceline.llm.lines import dedup_lines
from raceline.llm.neighbours import PivotIndex, quantize
from raceline.llm.pieces import encode_texts, load_model
from raceline.llm.pii import BASE_PII_KINDS, find_personal_data
from raceline.llm.quality import QualityModel, fit_quality_model, score_quality
from raceline.llm.tables import in_fold, read_table

HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def chat_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, using the preceding turns as context."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the labels to evaluate the classifier."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs_df, fit_on_training_folds(docs_df, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, QUALITY_FOLDS).alias("held_out"),
        "score",
        "predicted",
    )


def fit_on_training_folds(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit the quality classifier on the documents and labels outside the held-out fold."""
    is_training = ~in_fold(HELD_OUT_FOLD, QUALITY_FOLDS)
    return fit_quality_model(docs_df.where(is_training), labels_df.where(is_training))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they decode back to the original text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs_df, load_model(model_file), verify=True)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the exact top-k neighbours by inner product for each vector whose id is a multiple of `query_step`."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors_df).search(
        vectors_df.where(F.col("vec_id") % query_step == 0), k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    report_df = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, and count and hash the spans of the four base kinds."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_PII_KINDS),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with byte-level and word-level models trained on six of the corpus's seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"),
        in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their usage category."""
    return scan_licences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
