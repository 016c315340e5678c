"""Format conversations as training text, with round-trip validation against the chat template.

Text containing a control string could terminate its turn early or inject another. To prevent this,
each turn is rendered, parsed and compared with its source, with progressively stricter escaping
until the two match. Ordinary text is left unchanged. All steps are native Spark expressions.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.rows import null_to_empty, exclusive_running_sum

_CHAR_REFERENCE_ALPHABET = "&#0123456789;"


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without recomputing or duplicating ``value`` at each reference in ``func``."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end)*``.

    A rendered role or text must not contain a control string. ``reserved`` lists additional strings
    that a model's tokenizer may treat as control tokens. Escaping uses numeric character
    references, such as ``&#60;`` for ``<``.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(
            not control or control[0] in _CHAR_REFERENCE_ALPHABET
            for control in self.controls
        ):
            raise ValueError(
                f"control strings must not be empty or start with one of {_CHAR_REFERENCE_ALPHABET}"
            )
        if any(
            control != other and control in other
            for control in self.controls
            for other in self.controls
        ):
            raise ValueError("no control string may contain another")

    @property
    def controls(self) -> tuple[str, ...]:
        """The three turn delimiters, followed by the reserved strings."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    @property
    def _openers(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def render(self, turn: Column) -> Column:
        """Render a (role, text) turn without escaping it."""
        return F.concat(
            F.lit(self.turn_start),
            turn["role"],
            F.lit(self.role_end),
            turn["text"],
            F.lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped (role, text) turns, or return null if it violates the grammar."""
        control_pattern = "|".join(map(re.escape, self.controls))

        def parse_turns(fields: Column) -> Column:
            def take_every_third(offset: int) -> Column:
                return F.filter(fields, lambda _, i: i % 3 == offset)

            expected_delimiters = F.array_repeat(
                F.lit(list(self.controls[:3])), ((F.size(fields) - 1) / 3).cast("int")
            )
            delimiters_match = F.regexp_extract_all(
                formatted, F.lit(control_pattern), 0
            ) == F.flatten(expected_delimiters)
            gaps_are_empty = F.forall(take_every_third(0), lambda gap: gap == "")
            parsed = F.zip_with(
                take_every_third(1),
                take_every_third(2),
                lambda role, text: _build_turn_struct(role, text, self.unescape),
            )
            return F.when(delimiters_match & gaps_are_empty, parsed)

        return _evaluate_once(F.split(formatted, control_pattern), parse_turns)

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` for a single role or text."""
        return _apply_replacements(
            text,
            {
                _to_char_reference(character): character
                for character in [*self._openers, "&"]
            },
        )

    def escape(self, turn: Column) -> Column:
        """Escape a turn at the lowest level that round-trips through `render` and `parse`.

        The levels are tried in order: no escaping, escaping the first character of each control
        string, and escaping every such character and every ampersand. The last always succeeds.
        """
        escape_levels = [
            {},
            {
                control: _to_char_reference(control[0]) + control[1:]
                for control in self.controls
            },
            {
                character: _to_char_reference(character)
                for character in ["&", *self._openers]
            },
        ]

        def try_escape(replacements: dict[str, str]) -> Column:
            escaped_turn = _build_turn_struct(
                turn["role"],
                turn["text"],
                lambda field: _apply_replacements(field, replacements),
            )
            return F.when(
                self.parse(self.render(escaped_turn)) == F.array(turn), escaped_turn
            )

        return F.coalesce(*map(try_escape, escape_levels))


DEFAULT_TEMPLATE = ChatTemplate()


def _build_turn_struct(
    role: Column | str, text: Column | str, transform: Callable[[Column], Column]
) -> Column:
    return F.struct(transform(role).alias("role"), transform(text).alias("text"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into one row per conversation.

    The output columns are conv_id, part, formatted and loss_spans. Each loss span gives the
    zero-based position of a ``loss_role`` text in ``formatted``, in code points (start, length) and
    in UTF-8 bytes (byte_start, byte_length). The final text is parsed again, and the job fails if
    it does not match its source.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by
    escaped role and then escaped text, and duplicate rows are retained. Rows with a null conv_id
    form one conversation. Other columns are ignored, and empty input produces empty output.
    Invalid UTF-8 bytes become the replacement character.

    Each formatted text is a single value, so it must fit in a task's memory. If conversation length
    is unbounded, set ``turns_per_part`` to emit a separate ``part`` per range of that many turn numbers.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    source_turn = _build_turn_struct(
        "role", "text", lambda field: F.make_valid_utf8(null_to_empty(field))
    )
    escaped = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        _evaluate_once(source_turn, template.escape).alias("written"),
        F.xxhash64(source_turn).alias("source_hash"),
        (source_turn["role"] == loss_role).alias("has_loss"),
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "written"
    )
    rendered = template.render(F.col("written"))
    text = F.col("written.text")
    header = F.concat(
        F.lit(template.turn_start), "written.role", F.lit(template.role_end)
    )
    span = F.struct(
        (
            exclusive_running_sum(F.length(rendered), turn_window) + F.length(header)
        ).alias("start"),
        F.length(text).cast("long").alias("length"),
        (
            exclusive_running_sum(F.octet_length(rendered), turn_window)
            + F.octet_length(header)
        ).alias("byte_start"),
        F.octet_length(text).cast("long").alias("byte_length"),
    )
    conversations = (
        escaped.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("span", "written", "source_hash", "has_loss"))
            ).alias("turns")
        )
    )

    def validate_round_trip(formatted: Column) -> Column:
        parsed_hashes = F.transform(
            template.parse(formatted), lambda turn: F.xxhash64(turn)
        )
        error_message = F.format_string(
            "conversation %s does not parse back to its turns", "conv_id"
        )
        return F.when(parsed_hashes == F.col("turns.source_hash"), formatted).otherwise(
            F.raise_error(error_message)
        )

    return conversations.select(
        "conv_id",
        "part",
        _evaluate_once(
            F.array_join(F.transform("turns.written", template.render), ""),
            validate_round_trip,
        ).alias("formatted"),
        F.filter("turns", lambda turn: turn["has_loss"])["span"].alias("loss_spans"),
    )


def extract_loss_texts(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text of each loss span in a `format_conversations` row."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            start = (span["byte_start"] + 1).cast("int")
            length = span["byte_length"].cast("int")
            return template.unescape(encoded.substr(start, length).cast("string"))

        return F.transform("loss_spans", extract_span_text)

    return _evaluate_once(F.col("formatted").cast("binary"), extract_spans)


def digest_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests for reconciling each `format_conversations` row with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes all text under the loss mask, unescaped and concatenated without a separator.
    """
    parsed = formatted.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(extract_loss_texts(template), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
