"""Text operators against plain-Python versions on small rows, with nulls, blanks and repeats among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from playlens.llm import benchmark_leaks, language, language_model, lines, near_duplicates, passages, personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def sentence(rng, count, prefix="w", vocabulary=400):
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = sentence(rng, 300)
    out = [None, "", " \n\t ", "one two", "One TWO", "ünï côde ÄÖ x y z", base, base.upper(), base]
    for _ in range(25):  # edited copies that lie around the similarity limit
        copy = base.split()
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(1000)}"
        out.append(" ".join(copy))
    out += [sentence(rng, rng.randrange(1, 90)) for _ in range(40)]
    out.append(sentence(rng, 60_000, vocabulary=10**6))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", "s", 1, "k", "x") for i, t in texts.items()], SCHEMA)


def groups_of(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common)

    expected = groups_of(texts, linked)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), c, i == c) for i, c in expected.items()}
    assert len(set(expected.values())) < len(texts) - 12


def test_bands_find_documents_at_the_wanted_similarity():
    for percent in (50, 80, 85, 95):
        rows = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_duplicates.BANDED // rows) <= 1e-6
    assert near_duplicates.band_rows(85) == 5


def test_registers_estimate_similarity():
    import numpy as np

    rng = np.random.default_rng(3)
    for share in (0.3, 0.85):
        common = rng.integers(0, 2**63, int(4000 * share), np.uint64) * np.uint64(2)
        own = [rng.integers(0, 2**63, 2000 - len(common) // 2, np.uint64) * np.uint64(2) for _ in range(2)]
        a, b = (np.unique(np.concatenate([common, x])) for x in own)
        registers = [near_duplicates.registers(x)[None] for x in (a, b)]
        found, _ = near_duplicates.estimated_similarity(*registers, np.array([len(a)]), np.array([len(b)]))
        assert abs(found[0] - len(common) / (len(a) + len(b) - len(common))) < 0.2


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        next_row = [i]
        for j, y in enumerate(b, 1):
            next_row.append(min(row[j - 1] + (x != y), row[j] + 1, next_row[-1] + 1))
        row = next_row
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        at, char = rng.randrange(len(text) + 1), rng.choice("abc")
        text = rng.choice([text[:at] + char + text[at:], text[:at] + text[at + 1:], text[:at] + char + text[at + 1:]])
    return text


def test_banded_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(14)))
        b = edited(rng, a, rng.randrange(5))
        for limit in range(4):
            assert lines.edit_distance(a, b, limit) == min(edit_distance(a, b), limit + 1)


def states_the_same(a, b):
    """Equal digits; and equal letters, or word by word equal but for words of five characters or more."""
    def only(text, wanted):
        return "".join(c for c in text if wanted(c))

    pairs = list(zip(words(a), words(b)))
    return re.findall("[0-9]+", a) == re.findall("[0-9]+", b) and (only(a, str.isalnum) == only(b, str.isalnum) or (
        len(words(a)) == len(words(b)) and not any(x != y and min(len(x), len(y)) < 5 for x, y in pairs)))


def test_lines_that_state_different_facts_stay(spark):
    # Invented weather reports that differ in a name, a letter or a number only.
    rows = [f"Station {chr(65 + i % 26)} reported a temperature of {i} degrees at noon" for i in range(100)]
    rows += [f"Station {name} reported a mild temperature at noon" for name in ("A", "B", "North", "South")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert lines.repeated_lines(docs).count() == 0
    errors = docs.union(spark.createDataFrame([(200, rows[7].replace("temperature", "temperture"))], docs.schema))
    assert [(r.doc_id, r.repeated_lines) for r in lines.repeated_lines(errors).collect()] in ([(200, [0])], [(7, [0])])


@pytest.mark.parametrize("max_edits", [1, 2])
def test_repeated_lines_follow_from_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    bases = ["".join(rng.choice("abcdefgh7 ") for _ in range(rng.randrange(26, 60))).strip() for _ in range(8)]
    bases += [" ".join(rng.choice(["planted", "garden", "flowers", "window"]) for _ in range(6)) for _ in range(8)]
    rows, places = [(900, None), (901, ""), (902, "\n\n")], {}
    for doc in range(40):
        own = [edited(rng, rng.choice(bases), rng.randrange(3)) for _ in range(3)] + ["- a", "Short line."]
        rows.append((doc, "\n".join(own)))
        places |= {(doc, i): line.strip(" ").lower() for i, line in enumerate(own)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = {(r.doc_id, i) for r in lines.repeated_lines(docs, max_edits=max_edits).collect() for i in r.repeated_lines}

    def near(a, b):
        return min(len(a), len(b)) >= 24 and edit_distance(a, b) <= max_edits and states_the_same(a, b)

    kept = [places[p] for p in places.keys() - gone if len(places[p]) >= 10]
    assert len(set(kept)) == len(kept)
    assert not any(near(a, b) for i, a in enumerate(kept) for b in kept[:i])
    assert all(places[p] in kept or any(near(places[p], line) for line in kept) for p in gone)
    assert any(places[p] not in kept for p in gone)
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, max_edits=max_edits).collect()}
    for doc, text in rows:
        assert left[doc] == (None if text is None else "\n".join(
            line for i, line in enumerate(text.split("\n")) if (doc, i) not in gone))


def test_shared_passages_equal_brute_force(spark):
    rng = random.Random(21)
    shared = [sentence(rng, n, "p", 10**6).split() for n in (50, 51, 49, 90, 300)]
    rows = {900: None, 901: "", 902: " ", 903: "few words"}
    for doc in range(40):
        text = []
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            text += sentence(rng, rng.randrange(60), "o", 10**6).split() + passage[:rng.choice([len(passage), 55])]
        rows[doc] = "Ö  ".join([" ".join(text).upper(), sentence(rng, 20, "z", 10**6)])
    rows[50] = sentence(rng, 40_000, "q", 10**6) + " " + " ".join(shared[3])
    windows, expected, left = {}, {}, {}
    for doc, text in sorted(rows.items()):
        own = words(text)
        for i in range(len(own) - 49):
            windows.setdefault(tuple(own[i:i + 50]), doc)
    for doc, text in rows.items():
        found, own = list(WORD.finditer(text or "")), words(text)
        covered = sorted({j for i in range(len(own) - 49) if windows[tuple(own[i:i + 50])] < doc for j in range(i, i + 50)})
        runs = [[found[j].start() for j in covered if j - 1 not in covered], [found[j].end() for j in covered if j + 1 not in covered]]
        if covered:
            expected[doc] = list(zip(*runs))
        left[doc] = text and "".join(text[a:b] for a, b in zip([0, *runs[1]], [*runs[0], len(text)]))
    docs = spark.createDataFrame([(*r, 1) for r in rows.items()], "doc_id long, text string, window int")
    found = {r.doc_id: [tuple(p) for p in r.repeated_passages] for r in passages.repeated_passages(docs).collect()}
    assert found == expected and len(found) > 10
    assert {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()} == left


def test_language_is_learned_and_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "lich", "ung"], "cc": ["ció", "ña", "os", "ue"]}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(30))

    rows = [(i, text(lang := list(syllables)[i % 3]), lang) for i in range(150)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(i, text(list(syllables)[i % 3]), "wrong", 7.0) for i in range(60)] + [
        (100, None, "x", 7.0), (101, "12 !? 34", "x", 7.0), (102, "", "x", 7.0)]
    found = {r.doc_id: r for r in language.identify_language(
        spark.createDataFrame(fresh, "doc_id long, text string, lang string, score double"), model).collect()}
    assert sum(found[i].lang_pred == list(syllables)[i % 3] for i in range(60)) >= 58
    assert all(0 < found[i].score <= 1 for i in range(60))
    assert {(found[i].lang_pred, found[i].score) for i in (100, 101, 102)} == {("und", 0.0)}
    nothing = language.fit_language_model(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string"))
    assert nothing.languages == []


def test_a_rare_language_is_learned_too(spark):
    rng = random.Random(12)

    def text(syllables):
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(20))

    common, rare = ["ka", "to", "mi", "ru"], ["sch", "ein", "lich", "ung"]
    rows = [(i, text(common), "aa") for i in range(6000)] + [(i, text(rare), "bb") for i in range(6000, 6003)]
    for shift in range(3):  # other ids, other draws
        docs = spark.createDataFrame([(i + 10_000 * shift, t, x) for i, t, x in rows], "doc_id long, text string, lang string")
        model = language.fit_language_model(docs, max_sample=200)
        assert model.languages == ["aa", "bb"]
    fresh = spark.createDataFrame([(i, text(rare)) for i in range(20)], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_language(fresh, model).collect()} == {"bb"}


def test_temperature_softens_overconfident_scores():
    import numpy as np

    rng = np.random.default_rng(0)
    classes = rng.integers(0, 2, 400)
    scores = np.zeros((400, 2))
    scores[np.arange(400), np.where(rng.random(400) < 0.8, classes, 1 - classes)] = 20
    temperature = language.fit_temperature(scores, classes)
    assert abs(1 / (1 + math.exp(-20 / temperature)) - 0.8) < 0.2 or temperature == pytest.approx(5, rel=0.1)


def test_leaks_are_found_and_parts_of_items_are_not(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.choice([8, 30, 60, 300]), vocabulary=3000)) for i in range(150)] + [(500, "too short"), (501, None)]
    rows, expected = [(0, None), (1, ""), (2, "too short")], set()
    for doc in range(10, 90):
        item, question = items[rng.randrange(150)]
        before, behind = sentence(rng, rng.randrange(400), vocabulary=3000), sentence(rng, rng.randrange(400), vocabulary=3000)
        if doc % 2:
            rows.append((doc, f"{before}\n{question.upper()} {behind}"))
            expected.add((doc, item))
        else:
            rows.append((doc, f"{before} {' '.join(question.split()[:len(question.split()) // 2])} {behind}"))
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_answers_must_appear_too(spark):
    question = "which river runs through the old town of the capital"
    items = spark.createDataFrame([(1, question, "the green one"), (2, question, "another")], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, f"quiz: {question} it is the green one")], "doc_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, items, answer_col="answer").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


PERSONAL = [  # all invented for the test
    "mail ann.b%c@d.example.org, a@b x@y@z.com a@b.c%d@e.f", "host 10.0.0.255 and 1.2.3.256 or 1.2.3.4.5.6.7.8 0001.2.3.4",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, 1234567890123456789012", "ring +1 (555) 010-9999 or +12 3, +49 30 1234567.",
    "😀 é a@b.co +1 555 0100 99", "1" * 20_000, "a" * 20_000 + "@", "x@y.z " * 300, None, "", "+1(((((", "IBAN GB82 WEST 1234 5698 7654 32 ok",
    "IBAN GB82 WEST 1234 5698 7654 33", "social security 123-45-6789", "part number 123-45-6789",
]


def base_spans(text):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def keep(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if keep(kind, m[0])]


def test_personal_data_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(PERSONAL):
        base = [(s.kind, s.start, s.end) for s in found[i] if s.kind in ("email", "ip", "card", "phone")]
        assert base == base_spans(text), text
        assert all(text[s.start:s.end] == s.value for s in found[i])
    assert [[s.kind for s in found[i] if s.kind in ("iban", "ssn")] for i in (11, 12, 13, 14)] == [["iban"], [], ["ssn"], []]


@pytest.mark.parametrize("shared_share", [language_model.SHARED_SHARE, 200])
def test_scores_equal_a_plain_model(docs, texts, monkeypatch, shared_share):
    monkeypatch.setattr(language_model, "SHARED_SHARE", shared_share)
    train = {i: t for i, t in texts.items() if i % 4}
    model = language_model.fit_corpus_model(docs.filter("doc_id % 4 <> 0"))
    got = {r.doc_id: r for r in language_model.score_documents(docs, model).collect()}
    one, two, three = Counter(), Counter(), Counter()
    for text in train.values():
        t = [*words(text), None]
        one.update(t)
        two.update(zip(t, t[1:]))
        three.update(zip(t, t[1:], t[2:]))
    total, distinct = sum(one.values()), len(one)
    two, three = ({k: n for k, n in c.items() if n >= 2} for c in (two, three))
    followers = Counter()
    for gram, n in [*two.items(), *three.items()]:
        followers[gram[:-1]] += n - language_model.DISCOUNT

    def chance(history, word):
        if not history:
            return (one[word] + 1) / (total + distinct + 1)
        seen = one[history[0]] if len(history) == 1 else two.get(history, 0)
        lower = chance(history[1:], word)
        if not seen:
            return lower
        n = (two if len(history) == 1 else three).get((*history, word), 0)
        return (max(0, n - language_model.DISCOUNT) / seen) + (1 - followers[history] / seen) * lower

    for i, text in texts.items():
        t = [*words(text), None]
        base = sum(math.log10(chance((), w)) for w in t)
        score = sum(math.log10(chance(tuple(t[max(0, k - 2):k]), w)) for k, w in enumerate(t))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(one[w] > 0 for w in t), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score == pytest.approx(score, rel=1e-9)


def test_pairs_seen_twice_count_in_a_large_corpus(spark):
    filler = sentence(random.Random(11), 300_000)
    docs = spark.createDataFrame([(1, filler), (2, "rare pair"), (3, "rare pair")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, language_model.fit_corpus_model(docs)).collect()}
    assert found[2].score > found[2].base_score + 5


def test_trusted_text_is_kept_and_junk_is_not(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 60, vocabulary=200), "en" if i % 2 else None) for i in range(400)]
    rows += [(1000 + i, sentence(rng, 60, "JUNK!!", 10**6), "en") for i in range(40)] + [(2000, None, None), (2001, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(300)] * 2, "doc_id long")
    found = {r.doc_id: r for r in quality.judge_quality(docs, trusted).collect()}
    assert len(found) == len(rows)
    assert not any(found[1000 + i].kept for i in range(40))
    assert sum(found[i].kept for i in range(400)) >= 380


def test_every_held_out_document_counts_for_its_language(spark):
    """A language with few of very many trusted documents still gets its own threshold."""
    import numpy as np

    rng = random.Random(10)
    rows = [(i, f"w{rng.randrange(50)} w{rng.randrange(50)}", "aa" if i % 200 else "bb") for i in range(32_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality.judge_quality(docs, docs.select("doc_id")).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.filter(f"pmod(xxhash64(doc_id), {quality.HELD_OUT}) = 0").toPandas()
    assert (held_out["lang"] == "bb").sum() >= quality.MIN_LANGUAGE_DOCS
    for _, own in held_out.groupby("lang"):
        assert own["threshold"].to_numpy() == pytest.approx(np.quantile(own["perplexity"], quality.QUANTILE), rel=1e-12)


def test_word_model_probabilities_sum_to_one(spark):
    """Over all words and one unknown one, the model's chances after any context add up to one."""
    import numpy as np

    from playlens.llm.shared_files import open_shared

    rng = random.Random(9)
    name = quality.fit_trusted_model(spark.createDataFrame([(sentence(rng, 40, vocabulary=12),) for _ in range(30)], "text string"))
    keys, logs = open_shared(name)[:2]
    assert (10.0 ** logs).sum() < 1
    assert (10.0 ** logs).sum() + 1 / (len(keys) + 1) == pytest.approx(1, abs=0.1)
    assert (np.diff(keys.astype(float)) > 0).all()


@pytest.mark.parametrize("shared_share", [quality.SHARED_SHARE, 20])
def test_all_trusted_text_trains_the_quality_model(spark, monkeypatch, shared_share):
    """Perplexities equal those of a plain Kneser-Ney model of every trusted text, long ones and late ones included."""
    monkeypatch.setattr(quality, "SHARED_SHARE", shared_share)
    rng = random.Random(12)
    trusted = [f"t{rng.randrange(40)} t{rng.randrange(40)}" for _ in range(1500)] + [sentence(rng, 6000, vocabulary=90)]
    held_out = spark.range(3000).selectExpr("id", f"pmod(xxhash64(id), {quality.HELD_OUT}) = 0 as held").collect()
    free = [r.id for r in held_out if not r.held]
    texts = dict(zip(free, trusted)) | {5000: "t1 t2 never t3", 5001: None, 5002: sentence(rng, 50, vocabulary=90)}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    found = quality.judge_quality(docs, docs.filter("doc_id < 5000").select("doc_id")).collect()

    counts = {3: Counter()}
    for text in trusted:
        t = ["<", "<", *words(text), ">"]
        counts[3].update(zip(t, t[1:], t[2:]))
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    discounts, total, freed = {}, Counter(), Counter()
    for order, grams in counts.items():
        times = Counter(grams.values())
        share = times[1] / max(1, times[1] + 2 * times[2])
        discounts[order] = [min(k, max(0.1, k - (k + 1) * share * times[k + 1] / times[k])) if times[k] else 0.5 for k in (1, 2, 3)]
        for gram, n in grams.items():
            total[gram[:-1]] += n
            freed[gram[:-1]] += discounts[order][min(n, 3) - 1]

    def chance(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        if not total[gram[:-1]]:
            return chance(gram[1:])
        n = counts[len(gram)].get(gram, 0)
        return (n - (discounts[len(gram)][min(n, 3) - 1] if n else 0) + freed[gram[:-1]] * chance(gram[1:])) / total[gram[:-1]]

    assert len(found) == len(texts)
    for row in found:
        t = ["<", "<", *words(texts[row.doc_id] or ""), ">"]
        logs = [math.log10(chance(gram)) for gram in zip(t, t[1:], t[2:])]
        assert row.perplexity == pytest.approx(10 ** (-sum(logs) / len(logs)), rel=1e-6)


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, lines.drop_repeated_lines, passages.drop_repeated_passages, personal_data.find_personal_data,
    lambda d: benchmark_leaks.benchmark_leaks(d, d.select(d.doc_id.alias("item_id"), "text")),
    lambda d: language_model.score_documents(d, language_model.fit_corpus_model(d)),
    lambda d: language.identify_language(d, language.fit_language_model(d)),
    lambda d: quality.judge_quality(d, d.select("doc_id")),
])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0


