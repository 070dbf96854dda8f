"""Format conversations as training texts, with the spans over which the loss is computed.

Each batch of conversations is assembled column by column. Offsets are derived from the segment
lengths, and each segment type is then scattered into a preallocated buffer in one vectorized step.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.llm import arrays
from mailweave.llm.columns import let, text_or_empty, with_struct_fields
from mailweave.operators.sequences import running_total
from mailweave.operators.skew import broadcast_if_small
from mailweave.workspace import materialize

TURNS_PER_PART = 1_000
TURN_COLUMNS = ["turn", "role", "text"]
PART_COLUMNS = ["conv_id", "part", "n_parts"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `role_start`, role, `role_end`, text and `turn_end`.

    Any of the `controls` inside a role or text is escaped by inserting a backslash after its first
    character, in addition to any already there. This prevents content from injecting a turn and
    leaves all other text unchanged.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or "\\" in control or control[0] in control[1:]:
                raise ValueError(f"the control string {control!r} can't be escaped")
        for marker in (self.role_start, self.role_end, self.turn_end):
            if not marker.startswith(self.controls):
                raise ValueError(
                    f"the marker {marker!r} must begin with a control string"
                )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        return self._rewritten(text, self.controls, r"({})(\\*{})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return self._rewritten(text, self.controls[::-1], r"({})\\(\\*{})", "$1$2")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
        markers = map(re.escape, (self.role_start, self.role_end, self.turn_end))
        pattern = F.lit("(?s)" + "(.*?)".join(markers))
        roles, texts = (
            F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(roles, texts, build_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span in a formatted conversation."""

        def extract_text(span: Column) -> Column:
            escaped = formatted.substr(span["start"] + 1, span["end"] - span["start"])
            return let(escaped, self.unescape)

        return F.transform(spans, extract_text)

    @staticmethod
    def _rewritten(
        text: Column, controls: Sequence[str], pattern: str, replacement: str
    ) -> Column:
        """For each control, replace `pattern` formatted with its first character and remainder."""
        rewritten = text
        for control in controls:
            regex = pattern.format(re.escape(control[0]), re.escape(control[1:]))
            rewritten = F.regexp_replace(rewritten, regex, replacement)
        # Fast path: most texts contain no control's first character, which is much cheaper to check.
        prefix_checks = (
            text.contains(prefix)
            for prefix in sorted({control[0] for control in controls})
        )
        return F.when(reduce(operator.or_, prefix_checks), rewritten).otherwise(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    The result has ``conv_id``, ``part``, ``n_parts``, the ``formatted`` text, and the
    ``loss_spans`` of the trained role's texts as zero-based, end-exclusive code point offsets. A
    conversation of up to `turns_per_part` rows forms one part, regardless of turn numbering. Longer
    ones are split into parts of that size and distributed across tasks. Concatenating the parts in
    order gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    role = F.coalesce("role", F.lit("")).alias("role")
    normalized_df = turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_COLUMNS))).alias("turns")
    parts_df = (
        _with_parts(normalized_df, turns_per_part)
        .groupBy(*PART_COLUMNS)
        .agg(sorted_turns)
    )

    @F.arrow_udf(
        "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    def render_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turn_bounds = arrays.sizes_to_offsets(texts.value_lengths().to_numpy())
        sizes = arrays.segment_sums(
            pc.binary_length(texts.flatten()).to_numpy(), turn_bounds
        )
        slices = arrays.slice_by_size(sizes)
        return pa.concat_arrays(
            [_render_turns(roles[s], texts[s], template) for s in slices]
        )

    roles, texts = (
        F.transform(f"turns.{name}", template.escape) for name in ("role", "text")
    )
    return with_struct_fields(parts_df, render_batch(roles, texts)).drop("turns")


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, ranking only the rows of long conversations."""
    # Wrap the join key in a struct to make the joins null-safe.
    join_key = F.struct("conv_id").alias("conversation")
    turn_counts_df = df.groupBy("conv_id").count()
    long_keys_df = materialize(
        turn_counts_df.filter(F.col("count") > turns_per_part).select(join_key)
    )
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    if long_keys_df.isEmpty():
        return df.withColumns(single_part_cols)

    keyed_df = df.select("*", join_key)
    long_keys_df = broadcast_if_small(long_keys_df)
    # Duplicate rows can be ranked in any order, so they need not be shuffled to the same task.
    long_df = keyed_df.withColumn("origin", F.spark_partition_id()).join(
        long_keys_df, "conversation", "semi"
    )
    ranked_df = running_total(
        long_df, ["conversation"], [*TURN_COLUMNS, "origin"], F.lit(1)
    )
    multi_part_cols = {
        "part": F.floor((F.col("running_total") - 1) / turns_per_part),
        "n_parts": F.ceil(F.col("group_total") / turns_per_part),
    }
    short_df = keyed_df.join(long_keys_df, "conversation", "anti").withColumns(
        single_part_cols
    )
    return short_df.select(*PART_COLUMNS, *TURN_COLUMNS).union(
        ranked_df.withColumns(multi_part_cols).select(*PART_COLUMNS, *TURN_COLUMNS)
    )


def _render_turns(
    role_lists: pa.Array, text_lists: pa.Array, template: ChatTemplate
) -> pa.Array:
    roles = role_lists.flatten()
    texts = text_lists.flatten()
    turn_bounds = arrays.sizes_to_offsets(text_lists.value_lengths().to_numpy())
    role_start, role_end, turn_end = (
        pa.repeat(marker, len(texts))
        for marker in (template.role_start, template.role_end, template.turn_end)
    )
    segments = [role_start, roles, role_end, texts, turn_end]

    # One row per turn and one column per segment, so row-major order matches the output layout.
    sizes = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = arrays.sizes_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        starts = byte_offsets[i : -1 : len(segments)]
        output[arrays.ranges(starts, sizes[:, i])] = arrays.flatten_bytes(segment)[0]
    formatted = arrays.binary_array(buffer, byte_offsets[turn_bounds * len(segments)])

    char_offsets = arrays.sizes_to_offsets(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )
    trained_turns = np.flatnonzero(pc.equal(roles, template.trained_role))
    first_turns = np.repeat(turn_bounds[:-1], np.diff(turn_bounds))[trained_turns]
    base_offsets = char_offsets[first_turns * len(segments)]
    text_ends = (trained_turns + 1) * len(segments) - 1
    spans = {
        "start": char_offsets[text_ends - 1] - base_offsets,
        "end": char_offsets[text_ends] - base_offsets,
    }
    loss_spans = arrays.list_array(
        pa.record_batch(spans).to_struct_array(),
        np.searchsorted(trained_turns, turn_bounds),
    )
    columns = {"formatted": formatted.cast(pa.string()), "loss_spans": loss_spans}
    return pa.record_batch(columns).to_struct_array()
