"""Secret scanning with all rules combined in a deterministic finite automaton (DFA).

Each task makes one reverse pass over its text bytes to find where matches of any rule start. Only
the matches are then scanned forwards to find their ends. The cost of the reverse pass is
independent of the number of rules, and no backtracking or shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    greatest,
    lit,
    size,
    struct,
    substr,
    substring,
    when,
)

from tallyloom.llm.automaton import (
    SEPARATOR,
    Automaton,
    build_forward_dfa,
    build_reverse_dfa,
)
from tallyloom.llm.batches import Ragged, TextFunction, map_texts
from tallyloom.llm.columns import valid_utf8_text

_LANE_BYTES = 250


class SecretRule(NamedTuple):
    """A rule matching `context` followed by a `secret` of at least `min_length` characters."""

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# A PEM key is matched through its END line, regardless of how its lines are quoted. For a truncated
# key, the match covers the encryption headers and base64 runs, of which only the last may be short.
_PEM_LABEL = r"[A-Z ]*PRIVATE KEY-----"
_PEM_GAP = r"""(?:[\s"'>#]|\\[rn])"""
_BASE64 = r"[A-Za-z0-9+/=]"
_PEM_COMPLETE = rf"(?:-{{0,4}}[^-])*-----END {_PEM_LABEL}"
_PEM_TRUNCATED = (
    rf"(?:{_PEM_GAP}*(?:Proc-Type|DEK-Info): [A-Za-z0-9,-]+)*"
    rf"{_PEM_GAP}*{_BASE64}{{16,}}(?:{_PEM_GAP}+{_BASE64}{{16,}})*(?:{_PEM_GAP}+{_BASE64}+)?"
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", rf"-----BEGIN {_PEM_LABEL}(?:{_PEM_COMPLETE}|{_PEM_TRUNCATED})?"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Bearer\x20"),
    SecretRule("url_password", r"[^\s:/@]+@", 4, r"://[^\s:/@]+:"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` followed by the secret `spans` (`kind`, `start`, `end`) of each document.

    Each rule independently produces non-overlapping, leftmost-longest matches. A match whose secret
    is too short is dropped but still consumes its text. Spans cover the full match, as code point
    offsets with an exclusive end, and are sorted by start, then by rule order. Null or empty text
    has no spans. Duplicate rows are preserved.
    """
    patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
    automata = build_reverse_dfa(patterns), build_forward_dfa(
        [*patterns, *(rule.context for rule in rules)]
    )
    if automata[0].accepts[0]:
        raise ValueError("A rule must not match the empty text.")
    broadcast_dfas = docs.sparkSession.sparkContext.broadcast(
        [tuple(tables) for tables in automata]
    )

    def init_scanner() -> TextFunction:
        scanner = _Scanner(
            rules, *(Automaton(*tables) for tables in broadcast_dfas.value)
        )
        return lambda texts: [scanner.spans(texts)]

    spans_schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, init_scanner, spans_schema, keep_cols)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Redact secrets, replacing each group of overlapping spans with a single `placeholder`."""
    scanned = find_secrets(docs, rules, [struct("*").alias("row")])
    text = valid_utf8_text("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        parts = concat(acc["parts"], array(gap, lit(placeholder)))
        parts = when(span["start"] >= acc["end"], parts).otherwise(acc["parts"])
        return struct(
            parts.alias("parts"), greatest(acc["end"], span["end"]).alias("end")
        )

    def build_text(acc: Column) -> Column:
        return concat(array_join(acc["parts"], ""), substr(text, acc["end"] + 1))

    initial = struct(array(), lit(0)).cast("struct<parts: array<string>, end: long>")
    redacted = when(
        size("spans") > 0, aggregate("spans", initial, redact_span, build_text)
    )
    row = col("row").withField("text", redacted.otherwise(col("row.text")))
    return scanned.select(row.alias("row")).select("row.*")


class _Scanner:
    def __init__(
        self, rules: Sequence[SecretRule], reverse: Automaton, forward: Automaton
    ) -> None:
        self._rules = rules
        self._rows = reverse.transitions.astype(np.int32).ravel() * 256
        self._starting = reverse.accepts
        self._forward = forward.transitions.tolist()
        self._ending = forward.accepts.tolist()
        reachable, previous = forward.accepts, None
        while not np.array_equal(reachable, previous):
            reachable, previous = (
                reachable
                | np.bitwise_or.reduce(reachable[forward.transitions], axis=1),
                reachable,
            )
        self._may_end = reachable.tolist()

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        data, offsets = Ragged.of_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = sorted(self._matches(data))
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        for start, rule_idx, end in matches:
            text_idx = np.searchsorted(offsets, start, "right") - 1
            byte_pos = np.array([offsets[text_idx], start, end])
            base, start, end = (
                byte_pos - np.searchsorted(continuations, byte_pos)
            ).tolist()
            spans[text_idx].append(
                (self._rules[rule_idx].kind, start - base, end - base)
            )
        return spans

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self._states_after(data[::-1])[::-1]
        positions = np.flatnonzero((self._starting != 0).take(states))
        rule_masks = self._starting[states[positions]]
        content = data.tobytes()
        for rule_idx, rule in enumerate(self._rules):
            starts = positions[rule_masks >> rule_idx & 1 == 1]
            end = 0
            while (next_idx := np.searchsorted(starts, end)) < len(starts):
                start = int(starts[next_idx])
                secret_start, end = self._extend(content, start, rule_idx)
                if (
                    len(content[secret_start:end].decode(errors="ignore"))
                    >= rule.min_length
                ):
                    yield start, rule_idx, end

    def _states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte, vectorized across short lanes of the input.

        Each lane speculatively begins in the start state. If the previous lane ends in a different
        state, the lane is rescanned until it converges with its earlier states, which usually takes
        only a few bytes.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        steps = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, np.int32)
        current = entry_states = np.zeros(steps.shape[1], np.int32)
        for step_bytes, step_states in zip(steps, states):
            current = self._rows.take(
                current + step_bytes, out=step_states, mode="clip"
            )
        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            current = entry_states[lanes] = states[-1, lanes - 1]
            for step_bytes, step_states in zip(steps, states):
                current = self._rows[current + step_bytes[lanes]]
                differs = current != step_states[lanes]
                lanes, current = lanes[differs], current[differs]
                if not len(lanes):
                    break
                step_states[lanes] = current
        return states.T.ravel()[: len(data)] >> 8

    def _extend(self, content: bytes, start: int, rule_idx: int) -> tuple[int, int]:
        """Return the secret's start and end byte offsets for a rule's longest match at `start`."""
        match_bit = 1 << rule_idx
        context_bit = 1 << rule_idx + len(self._rules)
        state = 0
        pos = start
        context_end = start
        longest = (start, start)
        while self._may_end[state] & match_bit:
            if self._ending[state] & match_bit:
                longest = context_end, pos
            if self._ending[state] & context_bit:
                context_end = pos
            state = self._forward[state][content[pos]]
            pos = pos + 1
        return longest
