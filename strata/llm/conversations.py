"""Repair of conversations whose turns are lost, empty, repeated, cut off or under the wrong role.

A sound conversation starts with at most one system turn and then alternates user and assistant, ending with the
assistant; no turns at all are sound too.  Turns may be kept, put under another role, deleted or inserted, each
at a price, and the cheapest repair is wanted.

The price of a repair depends only on the roles and faults of the turns, so a conversation is written as a word
with one letter a turn.  Frequent pairs of letters are replaced by new symbols, and frequent pairs of these again
(Re-Pair).  For every symbol a small matrix tells the cheapest edits that lead from each state of the role pattern
to each other one; that of a pair is the min-plus product of its parts, and so is that of a whole conversation.
The edits themselves are ropes: texts kept as the two halves they consist of, written out only to settle ties.

* Turns are taken in the order of ``turn`` (nulls first), then role and text.  A null role or text is one space.
* A turn has one fault at most: ``blank`` without a character besides white space, ``duplicate`` if an earlier turn has
  the same role and text, ``truncated`` if the last such character is none of ``. ! ?``.
* Equally cheap repairs are decided by their letters: delete, insert, keep, rerole.
* Conversations without turns do not occur in the input and so not in the result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
GONE = "-"  # the letter of a turn that has to be deleted
FIRST_RULE = 0x4E00  # code points from here on name pairs
MAX_RULES, PAIRS_A_ROUND = 256, 32  # more rules save time and change no result
EDITS = {"K": "keep", "R": "rerole", "I": "insert"}

# States of the role pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_REPLY = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


class Rope:
    """A text kept as the two halves it was joined from, written out when it is compared or read."""

    __slots__ = ("_left", "_right", "_text")

    def __init__(self, text: str | None = None, left: Rope | None = None, right: Rope | None = None):
        self._text, self._left, self._right = text, left, right

    def __str__(self) -> str:
        if self._text is None:
            self._text = str(self._left) + str(self._right)
            self._left = self._right = None
        return self._text

    def __eq__(self, other) -> bool:
        return self is other or str(self) == str(other)

    def __lt__(self, other) -> bool:
        return str(self) < str(other)


def _keep(state: int, letter: str) -> int | None:
    """The state after keeping a turn with this role letter, if the pattern allows it there."""
    if letter == "s":
        return SYSTEM if state == START else None
    following = {"u": USER, "a": ASSISTANT}.get(letter)
    return following if following == _REPLY[state] else None


def _turn_matrix(letter: str) -> list[list]:
    """Cheapest (cost, edits) from each state to each other one over a single turn and insertions before it."""
    matrix = [[None] * 4 for _ in range(4)]
    price = CUT_OFF if letter.isupper() else 0
    for start in range(4):
        at, before, paid = start, "", 0
        for _ in range(3):  # a third insertion would only repeat a state
            ways = [(at, "D", DELETE)]
            if letter != GONE:
                ways += [(_REPLY[at], "R", REROLE + price), (_keep(at, letter.lower()), "K", price)]
            for end, edit, cost in ways:
                if end is not None:
                    way = (paid + cost, Rope(before + edit))
                    matrix[start][end] = min(matrix[start][end] or way, way)
            at, before, paid = _REPLY[at], before + "I", paid + INSERT
    return matrix


def _product(a: list[list], b: list[list]) -> list[list]:
    """Min-plus product: the cheapest way through any state in between."""
    return [[min(((left[0] + b[k][j][0], Rope(None, left[1], b[k][j][1])) for k, left in enumerate(row) if left and b[k][j]), default=None)
             for j in range(4)] for row in a]


# Insertions that complete the pattern from each state.
_COMPLETE = [(0, Rope("")), (2 * INSERT, Rope("II")), (INSERT, Rope("I")), (0, Rope(""))]


class Grammar:
    """Pairs of symbols in the order they were replaced, with the transfer matrix of every symbol."""

    def __init__(self, pairs: list[str]):
        self.rules = [(pair, chr(FIRST_RULE + i)) for i, pair in enumerate(pairs)]
        self.matrices = {letter: _turn_matrix(letter) for letter in "suaxSUAX" + GONE}
        for (left, right), symbol in self.rules:
            self.matrices[symbol] = _product(self.matrices[left], self.matrices[right])

    def compress(self, word: str) -> str:
        """A word, or several with line breaks between them, with all rules applied."""
        for pair, symbol in self.rules:
            word = word.replace(pair, symbol)
        return word

    def solve(self, compressed: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of one compressed word."""
        parts = [self.matrices[symbol] for symbol in compressed]
        if not parts:
            return 0, ""
        parts[0] = parts[0][START:START + 1]
        while len(parts) > 1:
            parts = [_product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, edits = min((way[0] + end[0], Rope(None, way[1], end[1])) for way, end in zip(parts[0][0], _COMPLETE, strict=True) if way)
        return cost, str(edits)


def learn_pairs(words: DataFrame, max_rules: int = MAX_RULES) -> list[str]:
    """The pairs to replace in a table of distinct ``word`` values, most frequent first.

    Each round counts neighbours in all words, as the pairs found so far leave them, and adds the most frequent ones.
    """
    pairs: list[str] = []
    while len(pairs) < max_rules:
        known = list(pairs)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grammar, total = Grammar(known), Counter()
            for batch in batches:
                text = grammar.compress("\n".join(batch.column(0).to_pylist()))
                total.update(Counter(zip(text, text[1:])))
            found = [(a + b, n) for (a, b), n in total.items() if "\n" not in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["pair", "n"])

        frequent = words.select("word").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        more = frequent.where("n > 1").orderBy(F.desc("n"), "pair").limit(min(PAIRS_A_ROUND, max_rules - len(pairs))).collect()
        if not more:
            break
        pairs += [row.pair for row in more]
    return pairs


def _ordered(turns: DataFrame) -> DataFrame:
    """The four columns used, without null roles and texts, each conversation in one partition."""
    one_space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return turns.select("conv_id", "turn", one_space("role"), one_space("text")).repartition("conv_id")


def _letter(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("x"))
    return F.when(fault.isin("blank", "duplicate"), F.lit(GONE)).when(fault == "truncated", F.upper(known)).otherwise(known)


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its ``position`` in the conversation, counted from 1, and its ``fault`` (null if none)."""
    in_time = F.asc_nulls_first("turn")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(in_time))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return (_ordered(turns).withColumn("copy", copy).withColumn("fault", fault)
            .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(in_time, "role", "text", "copy"))).drop("copy"))


def diagnose(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and ``cost`` and ``audit`` of the cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles do not
    follow each other.  ``audit`` has one letter an edit: K keep, R rerole, D delete, I insert.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    initial = F.substring("role", 1, 1)
    rows = (with_faults(turns).withColumn("letter", _letter(F.col("fault")))
            .withColumn("roles", F.concat(F.lag(initial).over(order), initial))
            .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))))
    counts = {kind: F.count_if(F.col("fault") == kind) for kind in ("blank", "duplicate", "truncated")}
    words = stored(rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[n.alias(kind) for kind, n in counts.items()], F.count_if(~F.col("roles").isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(letter) WITHIN GROUP (ORDER BY position)").alias("word")), "conversation-words")
    grammar = learn_pairs(stored(words.select("word").distinct(), "conversation-shapes"))

    @F.arrow_udf("struct<cost: long, audit: string>")
    def cheapest(column: pa.Array) -> pa.Array:
        rules = Grammar(grammar)
        shapes = column.dictionary_encode()
        found = [rules.solve(word) for word in rules.compress("\n".join(shapes.dictionary.to_pylist())).split("\n")]
        answers = pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], ["cost", "audit"])
        return answers.take(shapes.indices)

    return words.withColumn("repair", cheapest("word")).select("conv_id", "gaps", *counts, "illegal", "repair.cost", "repair.audit")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's edits; its first row holds them, its turns come after it in order."""
    names = ["conv_id", "position", "role", "text", "edit"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    conversation, edits, at, state, position = None, "", 0, START, 0
    out: list[list] = [[] for _ in names]

    def emit(role: str, text: str, edit: str) -> None:
        nonlocal state, position
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        position += 1
        for column, value in zip(out, (conversation, position, role, text, EDITS[edit]), strict=True):
            column.append(value)

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            emit(_ROLES[_REPLY[state]], "", "I")
            at += 1

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*[batch.column(name).to_pylist() for name in ("conv_id", "is_turn", "role", "text")], strict=True):
            if not is_turn:
                conversation, edits, at, state, position = conv_id, text, 0, START, 0
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    emit(role if edit == "K" else _ROLES[_REPLY[state]], text, edit)
            insert()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)
        out = [[] for _ in names]


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after ``repairs`` (see :func:`diagnose`), with the ``edit`` that each comes from.

    Conversations stay together and in order within a partition.  Turns are streamed, so a long conversation
    is never held in memory.
    """
    plans = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text")
    return placed.select("conv_id", "is_turn", "role", "text").mapInArrow(_apply, "conv_id long, position long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, current, done = None, None, []
    for batch in batches:
        for conv_id, position, role, text in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
            if position == 1:
                if digest:
                    done.append((current, digest.hexdigest()))
                digest, current = hashlib.sha256(), conv_id
            digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`diagnose` with ``repaired_sha256``, the digest of each repaired conversation.

    The digest covers ``role:text`` of every turn with a line break between turns.
    """
    repairs = stored(diagnose(turns), "conversation-repairs")
    # Each partition holds whole conversations in order, so digests follow in the same pass.
    digests = repaired_turns(turns, repairs).mapInArrow(_digests, "digest_id long, sha256 string")
    joined = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
    nothing = hashlib.sha256().hexdigest()
    return joined.select(*repairs.columns, F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"))
