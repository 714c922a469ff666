"""Near-duplicates, benchmark passages, secrets and quality on small made-up texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from macroframe.llm import decontamination, near_duplicates, ordinal_quality, secret_scan
from macroframe.llm.queries import document_grades, table


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def test_near_copies_form_one_group(documents):
    base = words(1, 120)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 120, 4)]
    others = [" ".join(words(k, 120)) for k in range(2, 6)]
    half = " ".join(base[:60] + words(9, 60))
    texts = [" ".join(base), *near, " ".join(base).upper(), *others, half, None, "", "...", "...", "two words", "two words"]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    last = len(texts) - 1
    want = {k: 0 if k < len(near) + 2 else k for k in range(len(texts))} | {last: last - 1}
    assert got == want
    kept = near_duplicates.one_of_each_group(documents(texts).union(documents(texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_large_group_around_one_text(documents):
    """Copies that differ from one another by more than the limit, but each less from the original."""
    base = words(1, 200)
    texts = [" ".join(w if (i % 50 != k) else f"new{k}{i}" for i, w in enumerate(base)) for k in range(50)]
    got = near_duplicates.near_duplicates(documents([*texts, " ".join(base)])).collect()
    assert {r.group_id for r in got} == {0}


def test_groups_equal_those_of_all_pairs(documents):
    """Many near copies of one text, chains of small changes, and texts that only share a common passage."""
    r, base, common = random.Random(5), words(1, 60), words(2, 12)

    def changed(text, n):
        text = list(text)
        for _ in range(n):
            text[r.randrange(len(text))] = "".join(r.choice("xyz") for _ in range(6))
        return text

    texts = [changed(base, r.randint(0, 3)) for _ in range(300)]
    for start in range(30):
        text = words(100 + start, r.randint(5, 40)) + common
        for _ in range(r.randint(1, 6)):
            texts.append(text)
            text = changed(text, 1)
    r.shuffle(texts)
    shingles = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(shingles[a] & shingles[b])
            if group[a] != group[b] and both >= 0.8 * (len(shingles[a]) + len(shingles[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {row.doc_id: row.group_id for row in near_duplicates.near_duplicates(documents([" ".join(t) for t in texts])).collect()}
    assert got == dict(enumerate(group))


def test_ids_that_stand_for_different_texts_lose_none(spark):
    a, b = " ".join(words(1, 50)), " ".join(words(2, 50))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (3, b), (3, b), (4, None)], "doc_id long, text string")
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert {row.text for row in kept} == {a, b, None}
    assert sorted(row.doc_id for row in kept if row.doc_id != 3) == [1, 2, 2, 4]


def test_copies_that_repeat_a_line(documents):
    """Each pair has the same words, but only one of its texts repeats its last line many times."""
    texts = []
    for k in range(20):
        body, line = words(100 + k, 40), words(200 + k, 10)
        texts += [" ".join(body + line), " ".join(body + line * 50)]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    assert got == {k: k - k % 2 for k in range(len(texts))}


def test_longest_matches_and_removal(spark, documents):
    item, short = words(1, 40), ["only", "four", "words", "here"]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, " ".join(short)), (7, None), (8, "!!")], "item_id long, text string")
    filler = words(2, 30)
    texts = [" ".join(filler[:3] + item[5:25] + filler[3:]), " ".join(filler + item[:12]), "Only four, WORDS here", None, " ".join(filler * 20 + item[:13])]
    found = decontamination.find_matches(documents(texts), benchmark, block_bytes=1).orderBy("doc_id").collect()
    assert [[tuple(m) for m in r.matches] for r in found] == [[(5, 3, 5, 20)], [], [(6, 0, 0, 4)], [], [(5, 600, 0, 13)]]
    assert [(r.n_words, r.n_hit) for r in found] == [(50, 20), (42, 0), (4, 4), (0, 0), (613, 13)]
    clean = decontamination.remove_contaminated(documents(texts), benchmark)
    assert clean.columns == documents([]).columns and sorted(r.doc_id for r in clean.collect()) == [1, 3, 4]
    assert decontamination.find_matches(documents(texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_matches_equal_those_of_all_places():
    """Texts of two words only, so that passages repeat and overlap in every way."""
    r = random.Random(4)
    texts, items = ([" ".join(r.choice("aab") for _ in range(r.randint(0, 40))) for _ in range(n)] for n in (40, 12))
    want = set()
    for t, text in enumerate(text.split() for text in texts):
        for i, item in enumerate(item.split() for item in items):
            least = min(4, len(item)) or 99
            for a in range(len(text)):
                for b in range(len(item)):
                    size = 0
                    while a + size < len(text) and b + size < len(item) and text[a + size] == item[b + size]:
                        size += 1
                    if size >= least and not (a and b and text[a - 1] == item[b - 1]):
                        want.add((t, i, a, b, size))
    n_words, found = decontamination.match_texts(pa.array(texts, pa.large_string()), decontamination.windows_of(pa.array(items, pa.large_string()), 4))
    assert n_words.tolist() == [len(text.split()) for text in texts]
    assert len(want) > 1000 and sorted(map(tuple, found.T.tolist())) == sorted(want)


def test_long_runs_of_one_word():
    text, item = (pa.array([" ".join(["again"] * n)], pa.large_string()) for n in (80_000, 800))
    _, found = decontamination.match_texts(text, decontamination.windows_of(item, 13))
    assert found.shape[1] == 80_000 + 800 - 2 * 13 + 1 and found[4].max() == 800


def test_secrets_are_found_and_redacted(documents):
    # All secrets are made up for this test.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    valid, wrong = f"ghp_{body}{secret_scan.checksum(body)}", f"ghp_{body}000000"
    texts = ["é PassWord = 'abc123' end", f"{valid} {wrong}", "AKIA" + "Q" * 16 + " AKIAQ", "f" * 24 + " " + "f" * 23, "token: abc", None]
    got = [r.spans for r in secret_scan.scan(documents(texts)).orderBy("doc_id").collect()]
    assert got == ["assign:2:20", "checked:0:40", "access:0:20", "hex:0:24", "", ""]
    clean = [r.text for r in secret_scan.redact(documents(texts)).orderBy("doc_id").collect()]
    assert clean == ["é [secret]' end", f"[secret] {wrong}", "[secret] AKIAQ", "[secret] " + "f" * 23, "token: abc", None]


def test_quality_on_held_out_texts(spark, documents):
    """Grade 2: plain words; 1: with a bad word; 0: shouted. The word lists are made up."""
    r, common = random.Random(1), words(3, 200)

    def text(grade):
        own = [r.choice(common) for _ in range(60)]
        return " ".join(own) if grade == 2 else " ".join([*own, "badword"]) if grade == 1 else " ".join(w.upper() + "!!" for w in own)

    grades = [k % 3 for k in range(600)]
    docs = documents([text(g) for g in grades])
    ratings = spark.createDataFrame([*enumerate(grades[:400]), (0, None), (9999, 1)], "doc_id long, grade long")
    model = ordinal_quality.fit(docs, ratings)
    held_out = [(r.expected_grade, grades[r.doc_id]) for r in ordinal_quality.predict(docs.where("doc_id >= 400"), model).collect()]
    assert sum(round(e) == g for e, g in held_out) >= 0.95 * len(held_out)
    kept = ordinal_quality.select_good(documents([text(2), text(0), None, ""]), model, least=0.5)
    assert [r.doc_id for r in kept.collect()] == [0]
    nothing = ordinal_quality.fit(docs, ratings.limit(0))
    assert ordinal_quality.predict(docs, nothing).where("expected_grade != 0").count() == 0


def test_selection_on_held_out_documents(spark, data_dir):
    """Fitted on half of the labels: few good texts of any length are lost, and few others stay."""
    docs, labels = (table(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels"))
    model = ordinal_quality.fit(docs, document_grades(labels.where("doc_id % 2 = 0")))
    judged = ordinal_quality.predict(docs, model).withColumn("keep", ordinal_quality.good_enough()).join(labels.where("doc_id % 2 = 1"), "doc_id")
    words = F.size(F.split("text", " "))
    length = F.when(words < 10, "shortest").when(words < 50, "short").otherwise("long")
    kind = F.when(F.expr("quality = 1 and toxic = 0"), length).when(F.expr("quality = 0"), "poor").when(F.expr("toxic = 1"), "toxic")
    kept = {r.kind: r.share for r in judged.groupBy(kind.alias("kind")).agg(F.avg(F.col("keep").cast("int")).alias("share")).collect()}
    assert kept["shortest"] >= 0.8 and kept["short"] >= 0.95 and kept["long"] >= 0.98, kept
    assert kept["poor"] <= 0.05 and kept["toxic"] <= 0.25, kept
