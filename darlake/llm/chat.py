"""Convert conversations into training examples: one per assistant turn, with preceding turns as context."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so long conversations are repartitioned in chunks of this size.
_EXAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening role separator text closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    delimiter and ``reserved`` string. This is reversible and prevents content from injecting a turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    # Control tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control tokens that must not appear unescaped inside a turn."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in ``text``."""
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *token_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into training examples.

    Output columns are conv_id, example (zero-based), is_last, text, loss_start and loss_length.

    Each assistant turn ends one example, and only its text contributes to the loss: ``loss_length`` code
    points starting at ``loss_start`` (zero-based). With ``keep_unanswered``, a conversation that does not
    end with an assistant turn gets an extra example with all its turns and an empty loss span.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation. There is
    no truncation: a conversation must fit in a single column value, as its last example does. Empty input
    produces no rows, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.separator),
        )
        return F.concat(header, template.escape(turn["text"]), F.lit(template.closing))

    def get_example_end(turn: Column, index: Column) -> Column:
        return F.when(
            (turn["role"] == ASSISTANT)
            | (F.lit(keep_unanswered) & (index == F.size("turns") - 1)),
            index,
        )

    conversations = (
        turns.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", render_turn).alias("rendered"),
            F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
        )
    )
    short_convs = conversations.filter(
        F.size("ends") <= _EXAMPLES_PER_CHUNK
    ).withColumn("first", F.lit(0))
    chunk_starts = F.explode_outer(
        F.sequence(F.lit(0), F.size("ends") - 1, F.lit(_EXAMPLES_PER_CHUNK))
    )
    long_convs = conversations.filter(F.size("ends") > _EXAMPLES_PER_CHUNK).withColumn(
        "first", chunk_starts
    )
    chunks = short_convs.union(long_convs.repartition("conv_id", "first"))

    ends_in_chunk = F.slice("ends", F.col("first") + 1, _EXAMPLES_PER_CHUNK)
    examples = chunks.select("*", F.posexplode(ends_in_chunk).alias("nth", "end"))
    example_idx = F.col("first") + F.col("nth")
    final_turn = F.col("rendered")[F.col("end")]
    reply_header = template.opening + ASSISTANT + template.separator
    reply_length = F.length(final_turn) - len(reply_header + template.closing)
    loss_length = F.when(final_turn.startswith(reply_header), reply_length).otherwise(0)
    return examples.withColumn(
        "text", F.array_join(F.slice("rendered", 1, F.col("end") + 1), "")
    ).select(
        "conv_id",
        example_idx.alias("example"),
        (example_idx == F.size("ends") - 1).alias("is_last"),
        "text",
        (F.length("text") - len(template.closing) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling examples with the source.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed, per turn) come from parsing the
    last example. ``loss_chars`` and ``loss_sha256`` cover the unescaped loss spans of all examples,
    in order. ``formatted_chars`` is the total length of the formatted examples.
    """
    loss_text = template.unescape(
        F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length"))
    )
    turns = F.when(F.col("is_last"), template.parse(F.col("text")))
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_examples = examples.withColumn("turns", turns).select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.struct("example", loss_text.alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    combined_loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed_examples.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(combined_loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(combined_loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
