"""Chat formatting by prefix-target expansion: each assistant turn becomes a training example with all prior turns."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
# Output size is quadratic in conversation length, so long conversations are split into batches to limit task skew.
EXAMPLES_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, `separator`, text, `end` and a newline.

    Markers inside roles and texts are escaped by inserting a backslash after the `<`, even if they already have
    backslashes there. Escaping is reversible and leaves all other backslashes and brackets (e.g. in code) unchanged.
    """

    start: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < len(markers) or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "markers must differ, and each must be a name in angle brackets"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), f"<{self._marker_ahead()}", r"<\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\{self._marker_ahead()}", "<")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = F.split(
                F.substr(formatted_turn, F.lit(len(self.start) + 1)),
                re.escape(self.separator),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, f"{re.escape(self.end)}\n"), ""),
            parse_turn,
        )

    def _marker_ahead(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in astuple(self))}))"


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand (`conv_id`, `turn`, `role`, `text`) rows into one training example per assistant turn.

    Returns `conv_id`, `n_turns`, `text` (the first `n_turns` turns, formatted), `loss_start`, `loss_end` and `is_last`
    (true for the conversation's longest example). The loss mask [`loss_start`, `loss_end`) is in code points and
    covers only the example's final reply. Turns after the last reply contribute no loss and are dropped, unless
    `keep_unanswered` is set, which adds one more example with all turns and an empty mask.

    Null roles and texts are treated as empty strings. Rows are ordered by `turn` (nulls last), with ties broken by
    role and text; duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation. Nothing is
    truncated, so each conversation must fit in a single string. Other columns are ignored, and empty input gives an
    empty result.
    """
    conversations = _format_conversations(turns, template, keep_unanswered)
    is_long = F.size("targets") > EXAMPLES_PER_BATCH
    batch_targets = F.slice("targets", "first", EXAMPLES_PER_BATCH)
    batches = (
        conversations.where(is_long)
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(EXAMPLES_PER_BATCH))
            ),
        )
        .withColumns(
            {
                "targets": batch_targets,
                "transcript": F.left(
                    "transcript", F.element_at(batch_targets, -1)["end"]
                ),
            }
        )
        .repartition("conv_id", "first")
        .drop("first")
    )
    targets = (
        conversations.where(~is_long)
        .unionByName(batches)
        .select("*", F.inline("targets"))
    )
    return targets.select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("last_target")).alias("is_last"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute checksums to verify that no turn was lost, altered or trained on twice.

    Returns one row per conversation: `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn)
    from its longest example, `loss_chars` and `loss_sha256` over all text under the loss masks in turn order,
    `formatted_chars` and `n_examples`.
    """
    loss_text = F.substr(
        "text", (F.col("loss_start") + 1), F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_cols = [
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    ]
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once, with the end offset and loss mask bounds of each example in `targets`."""
    turn_suffix = f"{template.end}\n"
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    normalized = turns.select(
        "conv_id", "turn", role.alias("role"), template.escape(text).alias("text")
    )
    formatted_turn = F.concat(
        F.lit(template.start),
        template.escape(role),
        F.lit(template.separator),
        text,
        F.lit(turn_suffix),
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    with_offsets = normalized.withColumns(
        {
            "n_turns": F.row_number().over(turn_window),
            "end": F.sum(F.length(formatted_turn))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "closes": F.lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = F.col("role") == TRAINED_ROLE
    is_target = is_reply | F.col("closes") if keep_unanswered else is_reply
    loss_end = F.col("end") - len(turn_suffix)
    loss_start = loss_end - F.when(is_reply, F.length("text")).otherwise(0)
    target = F.struct(
        "n_turns", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_turns", formatted_turn.alias("written")))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["written"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
        F.max(F.when(is_target, F.col("n_turns"))).alias("last_target"),
    )
