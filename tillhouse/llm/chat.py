"""Format conversations as training texts with a loss mask, using Spark expressions only."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import materialize_lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit conversation turns.

    ``roles`` maps each role to its opening and closing markers. Any other role name is written
    between the first two strings of ``other_role``, and the third closes its turn. Consecutive
    turns with the same role share one pair of markers and are separated by ``joiner``. The loss
    is computed on text from ``learned_role``.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    joiner: str = "[MORE]"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.control_strings
        non_leading_chars = {char for marker in markers for char in marker[1:]}
        if any(
            len(s) < 2 or _ESCAPE in s or s[0] in non_leading_chars for s in markers
        ) or any(
            marker.startswith(other) for marker, other in permutations(markers, 2)
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, must not begin "
                "with one another, and may use their first characters nowhere else"
            )

    @property
    def control_strings(self) -> list[str]:
        return [
            *(s for pair in self.roles.values() for s in pair),
            *self.other_role,
            self.joiner,
        ]

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert one after each control string's first character."""
        replacements = {_ESCAPE: 2 * _ESCAPE} | {
            s: s[0] + _ESCAPE + s[1:] for s in self.control_strings
        }
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
            replacements.items(),
            text,
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), section_turns: int = 512
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as training examples.

    Returns ``conv_id``, ``section``, ``is_split``, ``text`` and ``loss``, which lists the ``start``
    (zero-based, in code points) and ``length`` of each loss span. A conversation of up to
    ``section_turns`` rows becomes one example (section 0), regardless of turn numbering. Longer
    ones are flagged ``is_split`` and split into sections of that size, distributed across tasks.

    Null roles and texts are treated as empty, and long texts are not truncated. Rows with duplicate
    turn numbers are all kept, ordered by role and text; null turn numbers sort last. Null ids form
    a single conversation. Extra columns are ignored, and empty input produces no rows.
    """
    if section_turns < 1:
        raise ValueError("section_turns must be positive")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", role, text)
    sectioned_turns = _with_sections(
        turns.select("conv_id", turn.alias("turn")), section_turns
    )
    group_keys = ["conv_id", "section", "is_split"]
    sections = sectioned_turns.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    turn_groups = _merge_adjacent_turns(F.col("turns"))
    fragments = F.flatten(
        F.transform(turn_groups, lambda group: _render_fragments(group, template))
    )
    return sections.select(*group_keys, fragments.alias("fragments")).select(
        *group_keys,
        F.array_join("fragments.text", "").alias("text"),
        _compute_loss_spans(F.col("fragments")).alias("loss"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of (role, text)."""
    role_prefix, role_suffix, end_marker = template.other_role
    turn_groups = F.split(
        text,
        _build_alternation_pattern(
            [*(end for _, end in template.roles.values()), end_marker]
        ),
    )
    start_pattern = _build_alternation_pattern(
        [*(start for start, _ in template.roles.values()), role_suffix]
    )

    def parse_group(group: Column) -> Column:
        role = template.unescape(
            F.substring_index(F.substring_index(group, role_suffix, 1), role_prefix, -1)
        )
        for name, (start, _) in template.roles.items():
            role = F.when(group.startswith(start), name).otherwise(role)
        texts = F.split(
            F.split(group, start_pattern, 2)[1],
            _build_alternation_pattern([template.joiner]),
        )
        return F.transform(
            texts,
            lambda s: F.struct(role.alias("role"), template.unescape(s).alias("text")),
        )

    return F.flatten(
        F.transform(F.filter(turn_groups, lambda group: group != ""), parse_group)
    )


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substring(text, span["start"] + 1, span["length"])
        ),
    )


def digest_conversations(
    sections: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of formatted sections for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role
    and text; ``loss_chars`` and ``loss_sha256`` over all loss span text; and ``formatted_chars``.

    Sections are parsed within their partitions, and only those of split conversations are shuffled.
    Partial SHA-256 hashes cannot be merged, so their texts are concatenated before hashing.
    """
    parsed = sections.withColumn("turns", parse_turns(F.col("text"), template))
    serialized_turns = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    section_summaries = parsed.select(
        "conv_id",
        "section",
        "is_split",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.array_join(serialized_turns, "").alias("spoken"),
        F.array_join(
            extract_loss_texts(F.col("text"), F.col("loss"), template), ""
        ).alias("learned"),
    )

    def concat_sections(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("section", name)))[name], ""
        )

    split_conversations = section_summaries.filter("is_split").groupBy("conv_id")
    merged = split_conversations.agg(
        *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
        *[concat_sections(name).alias(name) for name in ("spoken", "learned")],
    )
    conversations = (
        section_summaries.filter("NOT is_split")
        .select(*merged.columns)
        .unionByName(merged)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )


def _with_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Assign a section to each (conv_id, turn) row, sorting only the long conversations."""
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_conv_ids = materialize_lookup(
        turn_counts.filter(F.col("count") > section_turns).select("long_id")
    )
    join_condition = F.expr("conv_id <=> long_id")
    short_convs = turns.join(long_conv_ids, join_condition, "anti")

    # The id breaks ties between duplicate rows, so they too can be numbered in parallel.
    long_convs = turns.join(long_conv_ids, join_condition, "semi").withColumn(
        "id", F.monotonically_increasing_id()
    )
    numbered = with_running_totals(
        materialize(long_convs), ["conv_id"], ["turn", "id"], place=F.lit(1)
    )
    return short_convs.selectExpr(
        "conv_id", "turn", "0L AS section", "false AS is_split"
    ).union(
        numbered.selectExpr(
            "conv_id", "turn", f"(place - 1) div {section_turns}", "true"
        )
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (role, texts) groups."""

    def merge_turn(groups: Column, turn: Column) -> Column:
        last_group = F.try_element_at(groups, F.lit(-1))
        extended_group = last_group.withField(
            "texts", F.array_append(last_group["texts"], turn["text"])
        )
        new_group = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(F.slice(groups, 1, F.size(groups) - 1), extended_group)
        return F.when(last_group["role"] == turn["role"], merged).otherwise(
            F.array_append(groups, new_group)
        )

    initial_groups = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(turns, initial_groups, merge_turn)


def _render_fragments(group: Column, template: ChatTemplate) -> Column:
    """Render a turn group as an ordered array of (text, is_learned) fragments."""

    def make_fragment(text: Column, is_learned: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_learned).alias("is_learned"))

    start_marker, role_suffix, end_marker = map(F.lit, template.other_role)
    start_marker = F.concat(start_marker, template.escape(group["role"]), role_suffix)
    for name, (start, end) in template.roles.items():
        start_marker = F.when(group["role"] == name, start).otherwise(start_marker)
        end_marker = F.when(group["role"] == name, end).otherwise(end_marker)

    def render_turn(text: Column, index: Column) -> Column:
        marker = make_fragment(
            F.when(index == 0, start_marker).otherwise(template.joiner)
        )
        is_learned = group["role"] == template.learned_role
        return F.array(marker, make_fragment(template.escape(text), is_learned))

    return F.array_append(
        F.flatten(F.transform(group["texts"], render_turn)), make_fragment(end_marker)
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, fragment: Column) -> Column:
        start = acc["position"]
        length = F.length(fragment["text"])
        spans = acc["spans"]
        extended_spans = F.array_append(
            spans, F.struct(start.alias("start"), length.alias("length"))
        )
        return make_state(
            start + length,
            F.when(fragment["is_learned"], extended_spans).otherwise(spans),
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start int, length int>>")
    )
    return F.aggregate(fragments, initial_state, update_state, lambda acc: acc["spans"])


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
