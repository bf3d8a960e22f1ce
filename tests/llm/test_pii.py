"""Personal data against the plain patterns in Python. All identifiers are
made up for the test."""

import re

from vinlake.llm import pii

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text, kind):
    pattern, keep = PLAIN[kind]
    return [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if keep(m[0])]


TEXTS = [None, "", "no data", "a@b.co_x@c.de,é@y.z @a.b x@y", "é😀 me.x+1@a-b.c.d. end@end", "1.2.3.4.5.6.7.8 0255.1.1.256 9.9.9.0009",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 41111111111111111111", "call +1 (017) 555-7713 ++49 30 1234567 +12 3",
         "7 " * 3000, "x@y.z " * 1500 + "1.1.1.1", "a" * 200_000, "1.2.3.4\n4111111111111111\n+1 222 333 4444 z@z.zz"]


def test_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, email string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        for kind in PLAIN:
            assert [(s.start, s.end) for s in got[i][kind]] == plain_spans(text, kind), (i, kind)
            assert all(s.value == text[s.start:s.end] for s in got[i][kind])


def test_contexts_find_unseen_identifiers(spark):
    rows = [f"word{i} write to u{i}@mail.example now" for i in range(20)] + [
        "please write to user#4711 today", "version number 12 of it", "see page 3 please"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.learned] for r in pii.find_personal_data(docs).collect()}
    assert got.pop(20) == ["user#4711"] and not any(got.values())


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.cd"), (None, "a@b.cd"), (1, "a@b.cd")], "doc_id long, text string")
    assert [len(r.email) for r in pii.find_personal_data(docs).collect()] == [1, 1, 1]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def plain_learned(texts, rounds=4, support=3, least=0.8):
    """Learned values per text by the same rules in plain Python, for texts of single-spaced words."""
    uses = []
    for i, text in enumerate(texts):
        known = [s for kind in PLAIN for s in plain_spans(text, kind)]
        for m in re.finditer(r"(?<!\S)[^\s0-9@]*[0-9@]\S*", text):
            gap = re.split(r"(?<!\S)[^\s0-9@]*[0-9@]\S*", text[:m.start()])[-1].lower()[-60:]
            words = gap.split()
            contexts = {" ".join(words[-n:]) for n in (1, 2, 3) if len(words) >= n}
            uses.append((i, m[0], contexts, any(a < m.end() and b > m.start() for a, b in known)))
    seeds = {t.lower() for _, t, _, seed in uses if seed}
    edges = {(c, t.lower()) for _, t, contexts, _ in uses for c in contexts}
    score = {t.lower(): float(t.lower() in seeds) for _, t, _, _ in uses}
    for _ in range(rounds):
        trusted = {}
        for context in {c for c, _ in edges}:
            tokens = [score[t] for c, t in edges if c == context]
            mean = sum(tokens) / (len(tokens) + 1)
            if mean >= least and sum(s >= least for s in tokens) >= support:
                trusted[context] = mean
        for token in score:
            wrong = 1.0
            for c, t in edges:
                if t == token and c in trusted:
                    wrong *= 1 - min(trusted[c], 0.999)
            score[token] = 1.0 if token in seeds else 1 - wrong
    found = [[] for _ in texts]
    for i, token, contexts, seed in uses:
        if not seed and contexts & set(trusted):
            found[i].append(token)
    return found


def test_contexts_learned_from_learned_identifiers(spark):
    """Badges are first seen where addresses stand, then teach a context of their own."""
    rows = [f"today{i} please write to u{i}@mail.example now" for i in range(40)]
    rows += [f"then{i} write to badge#{i} again" for i in range(9)]
    rows += [f"room{'x' * i} opened by holder badge#{i % 9} today" for i in range(12)]
    rows += ["it was opened by holder badge#77 at night", "see page 3 please", "version number 12 of it", "no identifiers here"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.learned] for r in pii.find_personal_data(docs).collect()}
    assert got == dict(enumerate(plain_learned(rows)))
    assert got[61] == ["badge#77"] and not any(got[i] for i in (62, 63, 64))
