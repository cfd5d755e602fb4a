"""Personal data, lexical search and conversation repair against plain readings of their rules, on invented rows."""

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import conversations, lexical_search, personal_data

ODD = [None, "", " \n\t", "one", "x" * 50_000, "\U0001F600 é ü\r\n"]


# --- personal data; all addresses, numbers and accounts below are made up for the tests ---

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def base_spans(text):
    checks = {"email": lambda m, d: True, "ip": lambda m, d: all(int(part) <= 255 for part in m.split(".")),
              "card": lambda m, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda m, d: 9 <= len(d) <= 15}
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(BASE.items()) for m in re.finditer(pattern, text or "")
             if checks[kind](m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_kinds_equal_their_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "@", ".", "1", "25", "+", "-", " ", "(", "é", "b.c", "4111111111111111", "_", "%", "\n", "0", "1.2.3.4", "a@b.c"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in BASE] == base_spans(text), text


def test_checksums_and_context_decide_on_further_kinds():
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)]
    assert kinds("pay GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("social security 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []
    assert kinds("call (020) 7946 0958") == ["local_phone"] and kinds("row (020) 7946 0958") == []
    likely, doubtful = (personal_data.find_spans(t)[0][3] for t in ("server 10.0.0.1", "version 10.0.0.1"))
    assert likely > doubtful


@pytest.mark.parametrize("text", ["x" * 1_000_000, "1" * 1_000_000, "+1" + " " * 1_000_000, "1." * 300_000 + "x", "a@" * 500_000])
def test_long_texts_take_linear_time(text):
    assert {kind for kind, *_ in personal_data.find_spans(text)} <= {"ip"}


def test_masking_keeps_rows_and_columns(spark):
    texts = [*ODD, "write to a.b@example.com or 10.1.2.3", "10.1.2.3"]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind string")
    masked = personal_data.mask_documents(docs)
    assert masked.columns == docs.columns
    expected = [*ODD, "write to [email] or [ip]", "[ip]"]
    assert [r.text for r in masked.orderBy("doc_id").collect()] == expected
    assert personal_data.mask_documents(docs.limit(0)).count() == 0


def test_report_lists_spans_and_their_digest(spark, scratch):
    texts = [*ODD, "é a@b.co, +1 (555) 010-9999 and 4111 1111 1111 1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in personal_data.personal_data_report(spark, scratch).collect():
        spans = base_spans(texts[row.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert (row.spans, row.base_sha256) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[0] == k for s in spans) for k in BASE)


# --- ranked search ---

def ranking(docs, queries, k=10):
    """Every document scored for every query with exact integers."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, result = Counter(t for _, c in counts for t in c), []
    for query, text in queries:
        scored = []
        for i, c in counts:
            length = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        result += [(query, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k])]
    return Counter(result)


def invented_texts(seed, n, longest):
    """Texts of common and rare made-up words."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    return [" ".join(word() for _ in range(rng.randint(1, longest))) for _ in range(n)]


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 7)
    texts = [*ODD, *invented_texts(1, 300, 60), *["w5 w9 the very same copy"] * 40, "W5-w9_W5\tÉ é"]
    docs = [*enumerate(texts), (None, "w9 w11 w12")]
    queries = [*enumerate([*ODD, *invented_texts(2, 20, 12), "w5 w9 copy", "É"]), (3, "w5 w9 copy"), (3, "w5 w9 copy")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS query", "1 AS n").repartition(5),
                                  spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "'x' AS terms"))
    assert Counter(tuple(r) for r in found.collect()) == ranking(docs, queries)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_blocks_are_skipped_without_loss(monkeypatch):
    rng = np.random.default_rng(5)
    shares = np.where(rng.random((3000, 60)) < 0.05, rng.integers(1000, 90_000, (3000, 60)), 0).astype(np.int32)
    weights = np.sort(rng.integers(1, 9000, 60))[::-1].astype(np.int64)
    queries = [np.sort(rng.choice(60, 8, replace=False)) for _ in range(20)]
    scored = []
    score = lexical_search.Shard.score
    monkeypatch.setattr(lexical_search.Shard, "score", lambda *args: scored.append(r := score(*args)) or r)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    lexical_search._search(lexical_search.Shard(lexical_search.Plan(queries, weights, 10), np.arange(3000), shares), best)
    for terms, (scores, ids) in zip(queries, best, strict=True):
        everything = shares[:, terms] @ weights[terms]
        order = np.lexsort((np.arange(3000), -everything))[:10]
        assert ids.tolist() == order.tolist() and scores.tolist() == everything[order].tolist()
    with_a_term = sum(np.count_nonzero(shares[:, terms].any(axis=1)) for terms in queries)
    assert sum(len(docs) for docs, _ in scored) < 0.5 * with_a_term


# --- conversations; their turns are made up for the tests ---

def cheapest_repair(turns):
    """(cost, edits, result) by trying edits in order of cost and letters."""
    following = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    heap = [(0, "", 0, "", [])]
    while heap:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i > len(turns):
            return cost, edits, out
        role = following[last]
        heapq.heappush(heap, (cost + 2, edits + "I", i, role[0], [*out, f"{role}:"]))
        if i == len(turns):
            if last in ("", "a"):
                heapq.heappush(heap, (cost, edits, i + 1, last, out))
            continue
        own, text, fault = turns[i]
        cut_off = fault == "truncated"
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, out))
        if not fault or cut_off:
            heapq.heappush(heap, (cost + 2 + cut_off, edits + "R", i + 1, role[0], [*out, f"{role}:{text}"]))
            if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                heapq.heappush(heap, (cost + cut_off, edits + "K", i + 1, own[0], [*out, f"{own}:{text}"]))


def expected_report(conv_id, turns):
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, judged = set(), []
    for _, role, text in turns:
        body = text.strip(conversations.WHITE_SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, edits, out = cheapest_repair(judged)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Cut off", " \t", "", None, "Yes.\n", "é."]
    talks = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for i in range(400)}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    found = {r.conv_id: tuple(r) for r in conversations.repair_report(table).collect()}
    assert found == {i: expected_report(i, turns) for i, turns in talks.items()}
    assert conversations.repair_report(table.limit(0)).collect() == []


def test_rules_change_no_repair_and_shorten_long_words():
    rng = random.Random(4)
    words = ["".join(rng.choices("suaxSUA-", k=rng.randint(1, 40))) for _ in range(100)]
    plain, packed = conversations.Grammar([]), conversations.Grammar(["ua", chr(conversations.FIRST_RULE) * 2, "a-", "-u", "uu"])
    for word in words:
        assert plain.solve(word) == packed.solve(packed.compress(word))
    assert packed.solve(packed.compress("ua" * 50_000)) == (0, "K" * 100_000)


def test_a_long_conversation_is_repaired_in_place(spark):
    turns = spark.range(20_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    repairs = conversations.diagnose(turns.where("turn != 10001"))
    row = repairs.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 20_000)
    result = conversations.repaired_turns(turns.where("turn != 10001"), repairs)
    assert result.where("edit = 'insert'").select("position", "role", "text").collect() == [(10_002, "assistant", "")]
    assert result.count() == 20_000
