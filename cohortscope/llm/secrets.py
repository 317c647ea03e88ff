"""Find secrets with one automaton for all rules.

The rules' expressions become one non-deterministic automaton, subset
construction makes it deterministic, and merging states that no text can tell
apart makes it small.  A scan then costs one table look-up for each byte,
however many rules there are.  A second automaton, of the mirrored rules, is
run only where something was found, from the find back to its beginning.

A rule ends in a repeated class of characters (the secret itself), as in
``token=[A-Za-z0-9]+``; matches are the leftmost ones that don't overlap, rule
by rule, as a regular-expression search finds them.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortscope.llm.common import read_input


class Rule(NamedTuple):
    """``least``: how many characters the closing class must match from its first accepted one on."""

    kind: str
    pattern: str
    least: int = 1
    any_case: str = ""  # the part of the pattern whose ASCII letters match in either case


KEYWORDS = "(password|passwd|secret|token|api_?key)"
RULES = (
    Rule("assign", KEYWORDS + r"""["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""", 6, KEYWORDS),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Further published key formats; each is a fixed prefix and a run of characters.
VENDOR_RULES = (
    Rule("github", "gh(p|o|u|s|r)_[A-Za-z0-9]+", 36),
    Rule("slack", "xox(a|b|p|r|s)-[A-Za-z0-9-]+", 20),
    Rule("stripe", "(s|r)k_live_[A-Za-z0-9]+", 24),
)
SPAN_SCHEMA = "doc_id long, secrets array<struct<kind:string,start:int,end:int>>"
DIGEST_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


class _Parser:
    """Expressions of literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``, as nested tuples."""

    def __init__(self, pattern: str, any_case: str):
        self._text, self._at = pattern, 0
        self._folded = range(pattern.find(any_case), pattern.find(any_case) + len(any_case)) if any_case else ()

    def _next(self, *options: str) -> bool:
        if self._at < len(self._text) and self._text[self._at] in options:
            self._at += 1
            return True
        return False

    def alternatives(self):
        options = [self._sequence()]
        while self._next("|"):
            options.append(self._sequence())
        return ("any", options) if len(options) > 1 else options[0]

    def _sequence(self):
        items = []
        while self._at < len(self._text) and self._text[self._at] not in "|)":
            items += self._repeated(self._atom())
        return "all", items

    def _repeated(self, atom) -> list:
        if self._next("?"):
            return [("any", [atom, ("all", [])])]
        if self._next("*"):
            return [("many", atom)]
        if self._next("+"):
            return [atom, ("many", atom)]
        if self._next("{"):
            end = self._text.index(",}", self._at)
            times, self._at = int(self._text[self._at:end]), end + 2
            return [atom] * times + [("many", atom)]
        return [atom]

    def _atom(self):
        folded = self._at in self._folded
        if self._next("("):
            inner = self.alternatives()
            self._at += 1
            return inner
        if self._next("["):
            end = self._text.index("]", self._at)
            body, self._at = self._text[self._at:end], end + 1
            chars, i = set(), 0
            while i < len(body):
                last = body[i + 2] if body[i + 1:i + 2] == "-" and i + 2 < len(body) else body[i]
                chars |= set(range(ord(body[i]), ord(last) + 1))
                i += 3 if last != body[i] or body[i + 1:i + 2] == "-" and i + 2 < len(body) else 1
            return "one", frozenset(chars)
        char = self._text[self._at]
        self._at += 1
        return "one", frozenset(map(ord, {char.lower(), char.upper()} if folded else {char}))


def _mirrored(node):
    kind, inner = node
    if kind == "one":
        return node
    if kind == "many":
        return kind, _mirrored(inner)
    parts = [_mirrored(x) for x in inner]
    return kind, parts[::-1] if kind == "all" else parts


class Automaton:
    """A minimal deterministic automaton: ``table[state + classes[byte]]`` is the next state.

    States are numbered in steps of the number of byte classes; those from
    ``first_accepting`` on accept the rules in ``accepts[state]``.
    """

    def __init__(self, trees: list, anywhere: bool):
        moves: list[list[tuple[frozenset, int]]] = []
        empty: list[list[int]] = []

        def state() -> int:
            moves.append([])
            empty.append([])
            return len(moves) - 1

        def build(node, start: int) -> int:
            kind, inner = node
            if kind == "one":
                moves[start].append((inner, end := state()))
            elif kind == "all":
                end = start
                for x in inner:
                    end = build(x, end)
            elif kind == "any":
                end = state()
                for x in inner:
                    empty[start].append(first := state())
                    empty[build(x, first)].append(end)
            else:
                empty[start].append(end := state())
                empty[build(inner, end)].append(end)
            return end

        origin = state()
        final = {}
        for rule, tree in enumerate(trees):
            empty[origin].append(first := state())
            final[build(tree, first)] = rule

        def closure(states) -> frozenset:
            found, todo = set(states), list(states)
            while todo:
                new = [x for x in empty[todo.pop()] if x not in found]
                found.update(new)
                todo += new
            return frozenset(found)

        # Bytes that every class treats alike share a column.
        sets = {chars for out in moves for chars, _ in out}
        alike: dict[tuple, int] = {}
        classes = bytes(alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256))
        sample = [classes.index(c) for c in range(len(alike))]

        begin = closure([origin])
        index, rows, todo = {begin: 0}, [], [begin]
        for now in todo:  # subset construction; the list grows on the way
            row = []
            for byte in sample:
                after = closure([to for s in now for chars, to in moves[s] if byte in chars])
                after = after | begin if anywhere else after
                if after not in index:
                    index[after] = len(index)
                    todo.append(after)
                row.append(index[after])
            rows.append(row)
        accepted = [frozenset(final[s] for s in states if s in final) for states in todo]

        # Minimisation: split groups of states until all of a group agree on where each byte leads.
        group = self._numbered(accepted)
        while True:
            finer = self._numbered([(group[s], *(group[t] for t in rows[s])) for s in range(len(rows))])
            if len(set(finer)) == len(set(group)):
                break
            group = finer
        member = {g: s for s, g in reversed(list(enumerate(group)))}
        order = sorted(member, key=lambda g: (bool(accepted[member[g]]), g != group[0], g))
        width = len(alike)
        place = {g: i * width for i, g in enumerate(order)}
        self.classes, self.width = classes, width
        self.table = [place[group[t]] for g in order for t in rows[member[g]]]
        self.accepts = {place[g]: accepted[member[g]] for g in order}
        self.first_accepting = min([p for p, rules in self.accepts.items() if rules], default=len(self.table))
        self.start = place[group[0]]

    @staticmethod
    def _numbered(keys: list) -> list[int]:
        seen: dict = {}
        return [seen.setdefault(k, len(seen)) for k in keys]


class SecretScanner:
    """Finds the matches of all rules in one pass over the bytes of a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self._rules = rules
        trees = [_Parser(r.pattern, r.any_case).alternatives() for r in rules]
        self._forward = Automaton(trees, anywhere=True)
        self._backward = [Automaton([_mirrored(t)], anywhere=False) for t in trees]

    def _begin(self, rule: int, data: bytes, accepted: int, earliest: int) -> int:
        """The leftmost start, from ``earliest`` on, of a match up to and with byte ``accepted``; or -1."""
        back = self._backward[rule]
        state, begin = back.start, -1
        dead = next((s for s in range(0, len(back.table), back.width)
                     if not back.accepts[s] and set(back.table[s:s + back.width]) == {s}), -1)
        for at in range(accepted, earliest - 1, -1):
            state = back.table[state + back.classes[data[at]]]
            if state >= back.first_accepting:
                begin = at
            elif state == dead:
                break
        return begin

    def _accepted(self, rule: int, data: bytes) -> int:
        """The first byte at which a match of one rule that begins in ``data`` is complete; or -1."""
        state = self._forward.start
        for at, column in enumerate(data.translate(self._forward.classes)):
            state = self._forward.table[state + column]
            if rule in self._forward.accepts[state]:
                return at
        return -1

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then in the order of the rules."""
        data = text.encode()
        table, state, first = self._forward.table, self._forward.start, self._forward.first_accepting
        hits = [(at, state) for at, column in enumerate(data.translate(self._forward.classes))
                if (state := table[state + column]) >= first]
        runs: list[list[int]] = []  # rule, first and last accepted byte
        last: dict[int, list[int]] = {}
        for at, state in hits:
            for rule in self._forward.accepts[state]:
                run = last.get(rule)
                if run and run[2] == at - 1:
                    run[2] = at
                else:
                    last[rule] = [rule, at, at]
                    runs.append(last[rule])
        found, free = [], [0] * len(self._rules)
        for rule, accepted, end in runs:
            begin = self._begin(rule, data, accepted, free[rule])
            if begin < 0:  # it began inside the match before; another may still begin after that
                accepted = self._accepted(rule, data[free[rule]:end + 1]) + free[rule]
                begin = self._begin(rule, data, accepted, free[rule])
            if begin >= 0:
                free[rule] = end + 1
                if end - accepted + 1 >= self._rules[rule].least:
                    found.append((begin, rule, end + 1))
        if len(text) != len(data):
            points, chars, at = {}, 0, 0
            for edge in sorted({x for begin, _, end in found for x in (begin, end)}):
                chars, at = chars + len(data[at:edge].decode()), edge
                points[edge] = chars
            found = [(points[begin], rule, points[end]) for begin, rule, end in found]
        return [(self._rules[rule].kind, begin, end) for begin, rule, end in sorted(found)]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES + VENDOR_RULES) -> DataFrame:
    """The secrets of every text as (kind, start, end) spans, ends exclusive.

    A null text counts as empty and has no spans; repeated rows give repeated
    results; other columns are ignored.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(SecretScanner(rules))  # a few hundred kB

    def run(batches):
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in scanner.value.scan(text or "")]
                     for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             names=["doc_id", "secrets"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SPAN_SCHEMA)


def secret_digest(secrets: DataFrame) -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans as text."""
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) n_{kind}"
              for kind in ("assign", "access", "hex")]
    return secrets.selectExpr("doc_id", *counts, f"sha2({written.format(base)}, 256) base_sha256",
                              f"{written.format('secrets')} spans")


def redact(text: str, spans: list[tuple[str, int, int]], mask: str = "[secret]") -> str:
    """The text with each found span replaced by ``mask``; overlapping spans share one."""
    out, at = [], 0
    for _, begin, end in spans:
        if begin >= at:
            out += [text[at:begin], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES + VENDOR_RULES) -> DataFrame:
    """The same rows with every secret in their texts masked; null texts stay null."""
    scanner = documents.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def run(batches):
        for batch in batches:
            texts = [text and redact(text, scanner.value.scan(text)) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(run, documents.schema)


def secrets_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind and the spans themselves."""
    return secret_digest(find_secrets(read_input(spark, base_dir, "documents")))
