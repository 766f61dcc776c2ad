"""Chat formatting for training, with output that parses back to exactly the original turns.

    conversation := turn*
    turn         := turn_start role role_end content turn_end

Roles and content must not contain control strings. Each turn is rendered, parsed and compared with
its source. If this round trip fails, the turn is retried with stricter escaping, so safe text is
left unchanged. Escaping uses numeric character references, such as `&#60;/s>`.

This module uses only built-in column expressions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.errors import ConfigError
from wardstar.functions import ColumnOrName, as_column
from wardstar.operators.ordered import scan_in_order, preceding_sum

_ESCAPE = "&"
_REFERENCE_CHARACTERS = frozenset("&#;0123456789")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus any other `reserved` strings that the model treats as special tokens."""

    turn_start: str
    role_end: str
    turn_end: str
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in _REFERENCE_CHARACTERS
            for control in self.role_controls
        ):
            raise ConfigError(
                "a template's strings must not be empty, or begin with a digit or one of &#;"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must not appear in a turn's content."""
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def role_controls(self) -> tuple[str, ...]:
        """Control strings that must not appear in a role."""
        return *self.controls, self.role_end


BOS_EOS_TEMPLATE = ChatTemplate("<s>", "\n", "</s>", reserved=("[INST]", "[/INST]"))
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", reserved=("<|im_end|>", "<|endoftext|>")
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = BOS_EOS_TEMPLATE,
    *,
    trained_role: str = "assistant",
    part_chars: int = 2**17,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Each span gives the zero-based `start` and the `length`, in characters, of a `trained_role`
    turn's content. To bound row size, long conversations are split into parts, each containing the
    complete turns that start in the same window of `part_chars` characters. Every part is parsed
    again after assembly, and the job fails if it does not round-trip.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    escaped_df = turns.select("conv_id", "turn", role, text).select(
        "conv_id", "turn", "role", "text", _escape_if_needed(template).alias("escaped")
    )
    header = _turn_header(F.coalesce("escaped.role", "role"), template)
    content = F.coalesce("escaped.text", "text")
    length = F.length(header) + F.length(content) + len(template.turn_end)
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    offsets_df = scan_in_order(
        escaped_df,
        ["conv_id"],
        sort_keys,
        {"offset": preceding_sum(length)},
        store=False,
    )

    source = F.struct("role", "text").alias("source")
    turn = F.struct("offset", header.alias("head"), content.alias("content"), source)
    parts = offsets_df.groupBy(
        "conv_id", F.floor(F.col("offset") / part_chars).alias("part")
    )
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    turn_end = F.lit(template.turn_end)
    part_text = F.array_join(
        F.transform("turns", lambda t: F.concat(t.head, t.content, turn_end)), ""
    )
    round_trips = parse_chat("text", template) == F.col("turns.source")
    spans = F.transform(
        F.filter("turns", lambda t: t.source.role == trained_role),
        lambda t: F.struct(
            (t.offset - F.col("turns")[0].offset + F.length(t.head))
            .cast("int")
            .alias("start"),
            F.length(t.content).alias("length"),
        ),
    )
    error = F.raise_error(
        F.format_string("conversation %s does not read back as written", "conv_id")
    )
    return parts.withColumn("text", part_text).select(
        "conv_id",
        "part",
        F.when(round_trips, F.col("text")).otherwise(error).alias("text"),
        spans.alias("loss_spans"),
    )


def parse_chat(text: ColumnOrName, template: ChatTemplate = BOS_EOS_TEMPLATE) -> Column:
    """Parse each turn's unescaped `role` and `text` without backtracking, stopping at the first error."""
    start, role_end, end = map(
        _regex_literal, (template.turn_start, template.role_end, template.turn_end)
    )
    role_pattern = _until_control_pattern(template.role_controls)
    content_pattern = _until_control_pattern(template.controls)
    turn_pattern = F.lit(
        rf"\G{start}({role_pattern}){role_end}({content_pattern}){end}"
    )
    return F.zip_with(
        F.regexp_extract_all(text, turn_pattern, 1),
        F.regexp_extract_all(text, turn_pattern, 2),
        lambda role, content: F.struct(
            _unescape(role, template.role_controls).alias("role"),
            _unescape(content, template.controls).alias("text"),
        ),
    )


def extract_loss_text(
    text: ColumnOrName, spans: ColumnOrName, template: ChatTemplate = BOS_EOS_TEMPLATE
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated in order."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            as_column(text).substr(span["start"] + 1, span["length"]), template.controls
        )

    return F.array_join(F.transform(spans, extract_span), "")


def _turn_header(role: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))


def _escape_if_needed(template: ChatTemplate) -> Column:
    """Return a turn's role and text with the least escaping that round-trips, or null if none is needed."""

    def round_trips(candidate: Column) -> Column:
        rendered = F.concat(
            _turn_header(candidate["role"], template),
            candidate["text"],
            F.lit(template.turn_end),
        )
        return parse_chat(rendered, template) == F.array(F.struct("role", "text"))

    roles = _escape_candidates(F.col("role"), template.role_controls)
    texts = _escape_candidates(F.col("text"), template.controls)
    verbatim, minimal, strict = (
        F.struct(role.alias("role"), text.alias("text"))
        for role, text in zip(roles, texts, strict=True)
    )
    return F.when(
        ~round_trips(verbatim), F.when(round_trips(minimal), minimal).otherwise(strict)
    )


def _escape_candidates(text: Column, controls: Iterable[str]) -> Iterator[Column]:
    """Yield three escaping levels: none, control strings only, and all their leading characters plus `&`."""
    yield text
    yield _replace(
        text,
        [
            (control, _character_reference(control[0]) + control[1:])
            for control in controls
        ],
    )
    yield _replace(
        text,
        [
            (character, _character_reference(character))
            for character in _ESCAPE + _leading_characters(controls)
        ],
    )


def _unescape(text: Column, controls: Iterable[str]) -> Column:
    return _replace(
        text,
        [
            (_character_reference(character), character)
            for character in _leading_characters(controls) + _ESCAPE
        ],
    )


def _replace(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _character_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _leading_characters(controls: Iterable[str]) -> str:
    return "".join(sorted({control[0] for control in controls}))


def _regex_literal(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _until_control_pattern(controls: Iterable[str]) -> str:
    """Build a regex matching up to the next control string. Possessive quantifiers avoid stack overflow."""
    leading_chars = _regex_literal(_leading_characters(controls))
    return f"(?:[^{leading_chars}]++|(?!{'|'.join(map(_regex_literal, controls))})[{leading_chars}])*+"
