"""The prefix trie against a trie of dictionaries.  All conversations are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

from cinestar.llm.conversation_trie import branch_conversations, build_trie, numbered_turns

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def made_up(seed: int = 2):
    rng = random.Random(seed)
    rows = []
    for c in [*range(0, 60), 70, 73, 5000, 9001]:
        if c % 11 == 4:
            continue
        length = 30 if c % 13 == 0 else rng.randrange(1, 12)
        rows += [(c, t, rng.choice(("user", "assistant", None)), rng.choice(("yes", "no", "é", "", None)), "x", 1) for t in range(length)]
    return rows + [(3, None, "system", "late", "x", 1), (3, None, None, None, "x", 1), rows[0], rows[0], (None, 1, "user", "lost", "x", 1)]


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    result = set()
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ending = sorted(c for c in inside if len(conversations[c]) == len(path))
        children = lambda p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)
        result.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), children(path),
                    sum(not children(p) for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(",".join(map(str, ending)).encode()).hexdigest()))
    return result


def ordered(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


def test_trie_of_branched_conversations(spark):
    rows = made_up()
    plain, rebuilt = ordered(rows), {}
    for c, turns in plain.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = plain.get(c - c % 5, [])[:h] + turns[h:]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in build_trie(*branch_conversations(df)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rebuilt)


def test_trie_of_plain_conversations_with_many_copies(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(5000) for t in range(2)] + [(c, t, "user", f"turn {t % 7}") for c in (6000, 6001) for t in range(20)]
    turns = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {tuple(r) for r in build_trie(turns, turns.select("conv_id").distinct()).collect()}
    assert got == brute_force(ordered(rows))


def test_no_conversations(spark):
    assert build_trie(*branch_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
