"""Format conversations as training transcripts with a loss mask, using only native Spark expressions.

Markers inside message text are escaped by inserting a backslash after their first character, even if backslashes are
already there. This prevents text from injecting a turn, makes escaping reversible, and leaves other text unchanged.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.ordered import with_window_columns, row_number_in_group

TURNS_PER_PART = 256
_MARKER_PATTERN = re.compile(r"[<\[][\w/|-]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a transcript. Each must be a unique word in angle or square brackets."""

    start: str
    # Opening and closing markers for each role's turns.
    roles: Mapping[str, tuple[str, str]]
    # Fallback markers for other roles: before the role name, between the name and the text, and after the text.
    other_role: tuple[str, str, str]
    # Marker between merged turns of the same role.
    separator: str

    def __post_init__(self):
        if len(set(self.markers)) < len(self.markers) or not all(
            map(_MARKER_PATTERN.fullmatch, self.markers)
        ):
            raise ValueError(
                "Markers must be distinct words in angle or square brackets."
            )

    @property
    def markers(self) -> list[str]:
        return [
            self.start,
            *chain(*self.roles.values()),
            *self.other_role,
            self.separator,
        ]

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters() + r"\\", "$1")

    def _first_characters(self) -> str:
        """Build a regex that captures the first character of any marker, escaped or not."""
        return (
            "("
            + "|".join(
                rf"\Q{marker[0]}\E(?=\\*+\Q{marker[1:]}\E)" for marker in self.markers
            )
            + ")"
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    start="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    separator="[MORE]",
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to (``conv_id``, ``part``, ``text``, ``loss_mask``).

    Consecutive turns with the same role are merged inside one pair of markers. The loss mask lists the ``start`` and
    ``end`` offsets, in code points, of each text from ``loss_roles``. Conversations longer than ``turns_per_part``
    turns are split into parts, each a standalone transcript, so no task has to hold a whole conversation in memory.

    A null role or text is treated as an empty string. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    prepared = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        F.monotonically_increasing_id().alias("copy"),
    )
    numbered = with_window_columns(
        prepared, ["conv_id"], prepared.columns[1:], number=row_number_in_group()
    )
    turn = F.struct("number", "role", template.escape(F.col("text")).alias("text"))
    parts = numbered.groupBy(
        "conv_id", F.floor((F.col("number") - 1) / turns_per_part).alias("part")
    )
    merged = parts.agg(
        _merge_adjacent_turns(F.sort_array(F.collect_list(turn))).alias("blocks")
    )
    segments = F.flatten(
        F.transform(
            "blocks", lambda block: _block_to_segments(block, template, loss_roles)
        )
    )
    return merged.withColumn(
        "segments", F.array_prepend(segments, _make_segment(F.lit(template.start)))
    ).select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("text"),
        _build_loss_mask(F.col("segments")).alias("loss_mask"),
    )


def parse_turns(
    transcript: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a transcript into the ``role`` and ``text`` of each original turn, splitting merged turns."""
    role_prefix, role_suffix, _ = template.other_role
    role_map = F.create_map(
        *(
            F.lit(text)
            for role, (opener, _) in template.roles.items()
            for text in (opener, role)
        )
    )
    opener_regex = _build_marker_regex(
        [role_prefix, *(opener for opener, _ in template.roles.values())]
    )
    header_regex = rf"(?s)^(?:\Q{role_prefix}\E(.*?)\Q{role_suffix}\E|{opener_regex})"

    def parse_block(block: Column) -> Column:
        custom_role = template.unescape(F.regexp_extract(block, header_regex, 1))
        role = F.coalesce(
            F.try_element_at(role_map, F.regexp_extract(block, header_regex, 0)),
            custom_role,
        )
        # Each text is followed by one marker, so the split ends with an empty string.
        texts = F.split(
            F.regexp_replace(block, header_regex, ""),
            _build_marker_regex(template.markers),
        )
        texts = F.slice(texts, 1, F.size(texts) - 1)
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.filter(
        F.split(transcript, f"(?={opener_regex})"),
        lambda block: block != template.start,
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_masked_text(
    transcript: Column, loss_mask: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""
    spans = F.transform(
        loss_mask,
        lambda span: transcript.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(spans, template.unescape), "")


def _build_marker_regex(markers: Collection[str]) -> str:
    return "|".join(rf"\Q{marker}\E" for marker in markers)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each holding one ``role`` and its consecutive ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last_block = F.try_element_at(blocks, F.lit(-1))
        preceding_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.array_append(
            preceding_blocks,
            make_block(F.array_append(last_block["texts"], turn["text"])),
        )
        with_new_block = F.array_append(blocks, make_block(F.array(turn["text"])))
        return F.when(last_block["role"] == turn["role"], merged).otherwise(
            with_new_block
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role string, texts array<string>>>"),
        append_turn,
    )


def _make_segment(text: Column, include_in_loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(include_in_loss).alias("learned"))


def _block_to_segments(
    block: Column, template: ChatTemplate, loss_roles: Collection[str]
) -> Column:
    """Expand a block into ordered marker and text segments, flagging those that contribute to the loss."""
    role = block["role"]
    role_prefix, role_suffix, closer = map(F.lit, template.other_role)
    opener = F.concat(role_prefix, template.escape(role), role_suffix)
    for name, (role_opener, role_closer) in template.roles.items():
        opener = F.when(role == name, role_opener).otherwise(opener)
        closer = F.when(role == name, role_closer).otherwise(closer)

    def prepend_marker(text: Column, index: Column) -> Column:
        marker = F.when(index == 0, opener).otherwise(template.separator)
        return F.array(
            _make_segment(marker), _make_segment(text, role.isin(*loss_roles))
        )

    return F.array_append(
        F.flatten(F.transform(block["texts"], prepend_marker)), _make_segment(closer)
    )


def _build_loss_mask(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("reached"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["reached"] + F.length(segment["text"])
        with_span = F.array_append(
            acc["spans"], F.struct(acc["reached"].alias("start"), end.alias("end"))
        )
        return make_state(
            end, F.when(segment["learned"], with_span).otherwise(acc["spans"])
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start int, end int>>")
    )
    return F.aggregate(segments, initial_state, add_segment)["spans"]
