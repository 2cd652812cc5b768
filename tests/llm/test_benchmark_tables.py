"""The benchmark search finds exactly the places that comparing everything finds."""

from __future__ import annotations

import random

from daybook.llm.decontamination import WINDOW, benchmark_words, compile_patterns


def _everywhere(rows, words):
    found = set()
    for item, text in rows:
        own = benchmark_words(text)
        patterns = [own[i : i + WINDOW] for i in range(len(own) - WINDOW + 1)] or ([own] if own else [])
        for p in patterns:
            found |= {(at, len(p), item) for at in range(len(words) - len(p) + 1) if words[at : at + len(p)] == p}
    return found


def test_search_equals_comparing_everything():
    pick = random.Random(1)
    for _ in range(500):
        letters = [b"a", b"b", b"c"][: pick.randint(1, 3)] + [b"w%d" % i for i in range(pick.choice([0, 20]))]
        text = lambda n: b" ".join(pick.choice(letters) for _ in range(n))
        rows = [(pick.choice([None, str(i)]), text(pick.choice([0, 1, 2, 3, 9, 10, 11, 14, 30]))) for i in range(pick.randint(1, 6))]
        words = benchmark_words(b" ".join([text(40), pick.choice(rows)[1], text(5)]))
        got = {(at, n, item) for table in compile_patterns(rows) for at, n, items in table.find(words) for item in items}
        assert got == _everywhere(rows, words)


def test_no_words_no_tables():
    assert compile_patterns([("a", None), ("b", b""), ("c", b" .,- ")]) == []
