"""Converts chat logs to training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request records one snapshot of a conversation per turn.
Each turn adds a hash of its position, role and text to a cumulative sum, which fingerprints every prefix.
A conversation is a redundant snapshot if its final sum equals an intermediate sum of another conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.joins import null_safe_join
from ledgersift.operators.series import Series
from ledgersift.workspace import materialize, release

# Two independent sums keep hash collisions negligible, even across many billions of prefixes.
_PREFIX_SUM_COLUMNS = ("first_sum", "second_sum")
_TURN_KEY = ("conv_id", "turn", "digest")


@dataclass(frozen=True)
class ChatFormatter:
    """Renders the maximal conversations from rows of `conv_id, turn, role, text`, as ChatML by default.

    Turns are ordered by `turn`, nulls first, with ties broken by a content hash. Conversations are compared by
    turn order, not turn numbers. Duplicate conversations are deduplicated to the smallest id. Each output row has
    at most `part_turns` turns, regardless of numbering, so no task has to hold a huge conversation in full.

    Null text is treated as empty and a null role as `unknown_role`. Duplicate rows count once, and rows with a
    null `conv_id` are dropped. Turn markers inside a role or text are escaped by inserting a space after their
    first character. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"
    part_turns: int = 4_096

    def render(self, conversations: DataFrame) -> DataFrame:
        """Render one row per retained conversation and `part`, where part 0 holds the first `part_turns` turns.

        Returns `conv_id`, `part`, `copies` (the number of identical conversations), `n_turns`, `text`,
        and `trained_spans`: the code point ranges of `trained_role` messages, including end markers.
        """
        turns = conversations.where(F.isnotnull("conv_id")).select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit(self.unknown_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        turns = turns.withColumn(
            "digest", F.md5(F.concat(F.md5("role"), F.md5("text")))
        )
        turn_keys = materialize(turns.select(*_TURN_KEY).distinct())
        prefixes = materialize(
            _with_prefix_sums(turn_keys).withColumn(
                "part", F.expr(f"position div {self.part_turns}")
            )
        )
        part_keys = prefixes.where(F.col("position") % self.part_turns == 0).select(
            "conv_id", "part"
        )
        retained_parts = materialize(
            part_keys.join(_find_maximal_conversations(prefixes), "conv_id")
        )
        turns = self._with_parts(turns, prefixes)
        release(turn_keys, prefixes)

        content = F.struct(
            "turn",
            "digest",
            *(self._defused(name).alias(name) for name in ("role", "text")),
        )
        parts = turns.join(retained_parts, ["conv_id", "part"]).groupBy(
            "conv_id", "part", "copies"
        )
        return self._as_text(
            parts.agg(F.sort_array(F.collect_set(content)).alias("turns"))
        )

    def _with_parts(self, turns: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Derive `part` from the turn number, joining only the exceptions to avoid shuffling the text."""
        default_part = F.expr(f"coalesce(turn div {self.part_turns}, 0)")
        overrides = materialize(
            prefixes.where(F.col("part") != default_part).select(*_TURN_KEY, "part")
        )
        return null_safe_join(turns, overrides, _TURN_KEY, "left").withColumn(
            "part", F.coalesce("part", default_part)
        )

    def _defused(self, column_name: str) -> Column:
        escaped = F.col(column_name)
        for marker in (self.turn_start, self.turn_end):
            escaped = F.replace(
                escaped, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return escaped

    def _as_text(self, parts: DataFrame) -> DataFrame:
        def render_turn(turn: Column) -> Column:
            prefix = F.lit(self.turn_start)
            suffix = F.lit(self.turn_end + "\n")
            return F.concat(prefix, turn.role, F.lit("\n"), turn.text, suffix)

        def get_trained_span(turn: Column, end: Column) -> Column:
            start = end - 1 - len(self.turn_end) - F.length(turn.text)
            return F.when(
                turn.role == self.trained_role,
                F.struct(start.alias("start"), (end - 1).alias("end")),
            )

        parts = with_columns_no_pushdown(
            parts, {"rendered": F.transform("turns", render_turn)}
        )
        end_offsets = F.aggregate(
            "rendered",
            F.array(F.lit(0)),
            lambda acc, turn: F.array_append(
                acc, F.element_at(acc, -1) + F.length(turn)
            ),
            lambda acc: F.slice(acc, 2, F.size(acc)),
        )
        return parts.select(
            "conv_id",
            "part",
            "copies",
            F.size("turns").alias("n_turns"),
            F.array_join("rendered", "").alias("text"),
            F.array_compact(F.zip_with("turns", end_offsets, get_trained_span)).alias(
                "trained_spans"
            ),
        )


def _with_prefix_sums(turn_keys: DataFrame) -> DataFrame:
    """Add each turn's `position`, its conversation's `n_turns`, and the inclusive cumulative hash sums."""
    hashed_turns = turn_keys.withColumn("lot", F.xxhash64("turn", "digest"))
    numbered = Series.of(
        hashed_turns, ["conv_id"], ["turn", "digest", "lot"]
    ).with_position("position", "n_turns")
    terms = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in _PREFIX_SUM_COLUMNS
    }
    prefixes = numbered.with_sums(terms).to_frame()
    return prefixes.withColumns(
        {name: F.col(name) + term for name, term in terms.items()}
    ).drop("lot")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id` and `copies` for each distinct conversation that is not a proper prefix of another."""
    is_last_turn = F.col("position") == F.col("n_turns") - 1
    conversations = prefixes.where(is_last_turn).groupBy(*_PREFIX_SUM_COLUMNS)
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes = (
        prefixes.where(~is_last_turn).select(*_PREFIX_SUM_COLUMNS).distinct()
    )
    return conversations.join(
        proper_prefixes, list(_PREFIX_SUM_COLUMNS), "left_anti"
    ).select("conv_id", "copies")
