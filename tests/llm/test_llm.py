"""Training-data operators against brute-force versions and exact round trips."""

from __future__ import annotations

import gzip
import io
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import folder
from leadforge.llm import (
    backoff_lm, chat_format, decontamination, language_id, ngram_join, quality_rules, sentencepiece_codec, sharding,
    steps, substring_dedup, warc,
)
from leadforge.llm.components import components
from leadforge.llm.queries import tokenizer_model

WORDS = "alder birch cedar dogwood elm fir gum hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan".split()
SCHEMA = "doc_id bigint, text string, member string, id int"      # the last two clash with names used inside


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts):
    """Made-up documents 0, 1, ... with two further columns."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one two", "one two", "a b c", "A  B\nC", "é " * 70, "x" * 5000, "🙂 ok"]


@pytest.fixture(scope="module")
def near_copies():
    out, base = list(ODD), prose(1, 120)
    for i in range(12):
        text = list(base)
        for j in range(i % 4):
            text[(i * 17 + j * 31) % 120] = "changed"
        out.append(" ".join(text))
    return out + [" ".join(prose(s, 60)) for s in range(2, 12)]


@pytest.mark.parametrize("k, num, den", [(3, 9, 10), (5, 4, 5)])
def test_similar_documents_match_brute_force(spark, near_copies, k, num, den):
    sets = []
    for t in near_copies:
        w = words(lower(t or ""))
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in root:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.linked_documents(table(spark, near_copies), k=k, num=num, den=den).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_regions_with_the_same_members_are_joined_once(spark):
    members = {1: [3, 5, 6], 2: [3, 5, 6], 3: [3, 5], 4: [7, 8], 5: [8, 7], 6: [4, 7]}
    rows = [(cell, member) for cell, found in members.items() for member in found]
    left = ngram_join.unlike_regions(spark.createDataFrame(rows, "cell bigint, member bigint")).collect()
    assert sorted(map(tuple, left)) == [(c, m) for c in (1, 3, 4, 6) for m in members[c]]


def test_edited_copies_join_their_text_before_they_are_compared_with_each_other(spark, monkeypatch):
    base = prose(1, 150)
    texts = [" ".join(base)]
    for i in range(40):                # made-up edits: all copies are near the text, few near each other
        places = {(i * 3 + j * 47) % 140 + 5 for j in range(3)}
        texts.append(" ".join(f"edit{i}x{at}" if at in places else word for at, word in enumerate(base)))
    rounds = []

    def joined(links):
        found = components(links).checkpoint()
        rounds.append(sorted(n for _, n in found.groupBy("component").count().collect()))
        return found

    monkeypatch.setattr(ngram_join, "components", joined)
    got = ngram_join.linked_documents(table(spark, texts), k=5, num=4, den=5).collect()
    assert {r.component_id for r in got} == {0}
    assert rounds[0] == [41]


def test_members_of_many_common_regions_meet_in_few(spark):
    rows = [(cell, member) for cell in range(60) for member in (1, 2, 3) if (cell * 7 + member) % 10]
    cells = ngram_join.with_witnesses(spark.createDataFrame(rows, "cell bigint, member bigint")).collect()
    pairs = [(x, y) for x in cells for y in cells if x.cell == y.cell and x.member < y.member]
    new = [(x.cell, x.member, y.member) for x, y in pairs if not any(a is not None and a == b for a, b in zip(x[2:], y[2:]))]
    first = {(min(c for c in range(60) if {(c, a), (c, b)} <= set(rows)), a, b) for a, b in ((1, 2), (1, 3), (2, 3))}
    assert first <= set(new) and len(pairs) > 140 and len(new) < 20


def test_components_of_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_repeated_passages_leave_all_texts_but_one(spark):
    passage = " ".join(prose(50, 60))
    texts = ODD + [" ".join(prose(s, 30)) + f" {passage} " + " ".join(prose(s + 100, 40)) for s in range(60, 65)]
    texts += [" ".join(prose(70, 90)), f"start\n{passage}"]
    docs = table(spark, texts)
    flagged = {r.doc_id for r in substring_dedup.repeated_paragraphs(docs).collect()}
    assert flagged == {*range(len(ODD), len(ODD) + 5), len(texts) - 1}
    out = substring_dedup.without_repeats(docs)
    assert out.columns == docs.columns
    after = {r.doc_id: r.text for r in out.collect()}
    runs = defaultdict(set)
    for i, t in after.items():
        w = words(t)
        for j in range(len(w) - 49):
            runs[tuple(w[j:j + 50])].add(i)
    assert all(len(x) == 1 for x in runs.values())
    assert all(after[i] == t for i, t in enumerate(texts) if i not in flagged) and passage in after[len(ODD)]


@pytest.mark.parametrize("unit", [1, 4, 9, 21])
def test_shared_runs_of_one_repeated_line_have_common_paragraphs(unit):
    run = (prose(7, unit) * 200)[:200]
    for length in (50, 200):
        texts = [" ".join(prose(s, 40) + run[:length] + prose(s + 1, 40)) for s in (300, 310)] + [" ".join(run[:length])]
        for band in range(2):
            held = [set(list(substring_dedup.paragraphs(pa.array([t]), 2))[band][3].tolist()) for t in texts]
            assert set.intersection(*held)


def test_repeated_passages_go_as_a_whole(spark):
    line, passages = prose(20, 7), [prose(s, 50 + s % 9) for s in range(700, 706)]
    edited = prose(710, 160)
    passages += [(line * 30)[:200], edited]
    texts, rest = [], []
    for i, passage in enumerate(passages):
        for copy in range(3):
            head, tail = ([f"{side}{i}x{copy}x{j}" for j in range(30)] for side in ("head", "tail"))
            body = list(passage)
            if passage is edited and copy:
                body[80] = f"changed{copy}"
            texts.append(" ".join(head + body + tail))
            rest.append(" ".join(head + body * (copy == 0) + [w for w in body if w.startswith("changed")] * (copy > 0) + tail))
    after = {r.doc_id: r.text.split() for r in substring_dedup.without_repeats(table(spark, texts)).collect()}
    for i, kept in enumerate(rest):           # a similar paragraph takes up to two unlike words at its ends along
        assert not Counter(after[i]) - Counter(kept.split()) and len(kept.split()) - len(after[i]) <= 5


def test_few_documents_with_many_repeats_are_not_broadcast(spark, capsys, monkeypatch):
    marks = spark.range(20).select("id", F.sequence(F.lit(0), F.lit(300_000)).alias("starts"))
    substring_dedup._beside(spark.range(50), marks, "id", 8 * F.size("starts")).explain()
    assert "Broadcast" not in capsys.readouterr().out
    passage = " ".join(prose(810, 80))
    docs = table(spark, [f"{' '.join(prose(s, 40))} {passage}" for s in range(820, 825)] + [None, ""])
    broadcast = {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()}
    monkeypatch.setattr(substring_dedup, "LIGHT", 0)
    assert {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()} == broadcast


def test_similar_documents_leave_no_shuffle_files(spark):
    spark.conf.set(steps.CLEANUP, "false")
    ngram_join.linked_documents(table(spark, ["one two three four", "one two three four"]))
    assert spark.conf.get(steps.CLEANUP) == "true"


def test_common_parts_are_those_of_similar_paragraphs():
    rng, rows = random.Random(3), []
    for _ in range(150):
        unit = [rng.randrange(30) for _ in range(rng.choice([1, 2, 3, 9, 26]))]
        base = [rng.randrange(30) for _ in range(rng.randrange(9))] + unit * 30
        rows += [base[:26], base[:25] + [31], base[1:27], [31, 32] + base[2:26], base[:12] + [31] + base[13:26],
                 base[:10] + base[11:27]]
    hashes = np.array(rows, np.uint64)
    values, shingles = {}, [[tuple(r[i:i + 5]) for i in range(22)] for r in rows]
    grams = np.array([[values.setdefault(g, len(values)) for g in s] for s in shingles], np.uint64)
    held = {i: set(h.tolist()) for at, part in substring_dedup.common_parts(hashes, grams, 0.8) for i, h in zip(at, part)}
    for i in range(len(rows)):
        for j in range(i // 6 * 6, i):
            both = (Counter(shingles[i]) & Counter(shingles[j])).total()
            assert bool(held[i] & held[j]) == (both >= 0.8 * (44 - both) and shingles[i][11] == shingles[j][11])


def test_edited_copies_meet_among_unlike_paragraphs(spark):
    """Many contexts of one frequent phrase; each pair of texts differs in an outer word only."""
    grams = lambda text: list(substring_dedup.paragraphs(pa.array([text]), 1))[0]
    phrase = min((prose(s, 5) for s in range(400, 3400)), key=lambda w: int(substring_dedup.mix(
        substring_dedup.shingles(substring_dedup.hash_words(pa.array([" ".join(w)])), 5)[0] ^ np.uint64(0x51ED27))[0]))
    texts = []
    for s in range(20):
        body = prose(500 + s, 11) + phrase + prose(600 + s, 9)
        texts += [" ".join(body + [f"end{s}{x}"]) for x in "ab"]
    assert all(len(grams(t)[0]) == 1 for t in texts)
    found = substring_dedup.repeated_paragraphs(table(spark, texts), bands=1).collect()
    assert {(r.doc_id, r.original_id) for r in found} == {(i, i // 2 * 2) for i in range(40)}


def test_only_listed_paragraphs_are_sent_to_meet_similar_ones():
    texts = pa.array([" ".join(prose(s, 200)) for s in range(320, 326)])
    contents = np.unique(np.concatenate([band[3] for band in substring_dedup.paragraphs(texts, 2)])).view(np.int64)
    lists = pa.array([contents[:3].tolist(), *[[]] * 5], pa.list_(pa.int64()))
    batch = pa.record_batch({"text": texts, "contents": lists})
    sent = b"".join(x for out in substring_dedup._parts(iter([batch]), 2, 0.8, 4) for x in out.column("entries").to_pylist())
    assert set(np.frombuffer(sent, np.int64).reshape(-1, 3)[:, 2].tolist()) == set(contents[:3].tolist()) and len(contents) > 3


def test_paragraphs_do_not_depend_on_the_texts_beside_them():
    column = pa.array([" ".join(prose(s, 200)) for s in range(300, 306)])
    contents = lambda texts: {x for band in substring_dedup.paragraphs(texts, 2) for x in band[3].tolist()}
    assert contents(column) == set().union(*(contents(column.slice(i, 1)) for i in range(len(column))))


def test_edit_search_is_the_least_edit_distance():
    rng = random.Random(4)
    for _ in range(60):
        p, t = (bytes(rng.choices(b"abc", k=n)) for n in (rng.randint(1, 70), rng.randint(0, 90)))
        row = [0] * (len(t) + 1)
        for i, c in enumerate(p, 1):
            last, row = row, [i]
            for j, d in enumerate(t, 1):
                row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
        assert decontamination.edit_search(p, t)[0] == min(row)


def test_benchmark_items_are_found_with_edits_only_within_budget(spark):
    item = " ".join(prose(9, 20))
    near = item.replace("a", "4", 8).upper()
    far = "".join("#" if i % 5 == 0 else c for i, c in enumerate(item))
    docs = table(spark, [*ODD, f"before {item} after", f"before\n{near}", far, " ".join(prose(10, 200))])
    bench = spark.createDataFrame([(3, item), (4, None), (5, "short")], "item_id bigint, text string")
    got = {(r.doc_id - len(ODD), r.item_id, r.distance) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(0, 3, 0), (1, 3, 8)}
    assert decontamination.without_contaminated(docs, bench).count() == docs.count() - 2


def test_short_benchmark_items_match_brute_force(spark):
    rng = random.Random(8)
    items = ["".join(rng.choices("abcdefgh ", k=n)).replace(" ", "i", 1) for n in [*range(5, 60), *range(60, 101, 4)]]
    texts = list(ODD)
    for item in items:
        for edits in (0, len(item) // 10, len(item) // 10 + 2):
            text = list(item)
            for at in rng.sample(range(len(item)), min(edits, len(item))):
                text[at] = rng.choice(["", "#", text[at] + "#"])
            texts.append("".join([*rng.choices("uvwxyz ", k=30), *text, *rng.choices("uvwxyz ", k=rng.choice([0, 20]))]))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = defaultdict(lambda: 999)
    for r in decontamination.contaminated(table(spark, texts), bench).collect():
        got[r.doc_id, r.item_id] = min(got[r.doc_id, r.item_id], r.distance)
    fold = lambda t: re.sub(r"[\t-\r]", " ", lower(t or "")).encode()
    want = {(d, i): decontamination.edit_search(fold(item), fold(t))[0] for d, t in enumerate(texts) for i, item in enumerate(items)}
    assert dict(got) == {(d, i): n for (d, i), n in want.items() if n <= len(items[i]) // 10}


def test_language_held_out_accuracy_and_texts_without_letters(spark, data_dir):
    docs = spark.read.parquet(folder(data_dir, "sf0.01") + "/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    net = language_id.train(docs.where(fold != 1))
    held = language_id.identify(docs.where(fold == 1), net)
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    odd = language_id.identify(table(spark, [None, "", "12 34!", "the and of"]), net, keep_text=False).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3].lang_pred != "und" and odd[0].score == 0
    assert language_id.identify(table(spark, ["a"]), language_id.Network([])).first().lang_pred == "und"


def test_quality_counts_match_brute_force(spark):
    texts = ODD + ["a b c a b c d", "x x x x", "l1 a\nl1 a\n\nl2 # $", " ".join(prose(3, 80) * 2)]
    for r in quality_rules.judged(table(spark, texts)).collect():
        w = words(texts[r.doc_id])
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {i + j for i, x in enumerate(runs) if runs.count(x) > 1 for j in range(3)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.doc_id] or "")), len(lines) - len(set(lines)))
        assert r.kept == (not r.failed)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [" ".join(prose(s, 5 + s % 40)) for s in range(1500)] + ["the same text again"] * 90 + ODD
    rows, _ = sharding.assigned(table(spark, texts), 4)
    by = defaultdict(list)
    for r in rows.collect():
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        by[r.shard].append(r)
    size = [sum(r.size for r in by[s]) for s in range(4)]
    assert max(size) - min(size) < 0.06 * sum(size)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())
    assert len({s for s, x in by.items() for r in x if texts[r.doc_id] == "the same text again"}) == 1


def test_reply_trees_format_their_best_path_reversibly(spark):
    # Made-up chat turns with control strings inside.
    rows = [(1, 1, None, "user", "hi <|end|> <\\|turn|>", 1.0), (1, 2, 1, "assistant", "low", 0.1),
            (1, 3, 1, "assistant", "best <|text|>", 0.9), (1, 4, 3, "user", None, 0.9), (2, 1, 9, "user", "orphan", None),
            (3, 1, 2, "user", "on a cycle", 1.0), (3, 2, 1, "user", "on a cycle", 1.0)]
    nodes = spark.createDataFrame(rows, "tree int, node bigint, parent bigint, role string, text string, score double")
    nodes = nodes.withColumn("text", F.coalesce("text", F.lit("")))
    out = chat_format.conversations(nodes).select(
        "tree", chat_format.turns_of(F.col("text")).alias("turns"),
        chat_format.learned_text(F.col("text"), F.col("loss")).alias("learned"))
    got = {r.tree: ([tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert got == {1: ([("user", rows[0][4]), ("assistant", "best <|text|>"), ("user", "")], "best <|text|>"),
                   2: ([("user", "orphan")], "")}


def test_archives_read_back_with_revisits_resolved(spark, scratch):
    # Made-up pages; one payload looks like a record itself.
    big, fake = "é" * 600, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40
    rows = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", fake)]
    path = os.path.join(scratch, "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), path, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.payload for i, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert [(i, r.refers_to) for i, r in got.items() if r.record_type == "revisit"] == [(1, 2)]
    parts = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert sum(len(list(warc.records(io.BytesIO(gzip.open(os.path.join(path, f)).read())))) for f in parts) == 6


def test_token_ids_equal_the_reference_encoder_and_decode(spark, near_copies):
    texts = near_copies + ["a  b", " lead", "trail ", "\t\n \n", "日本語 text", "abc" * 60, "=" * 99, "U+2581 ▁ kept", "a\x00b"]
    model = tokenizer_model()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepiece_codec.encoded(table(spark, texts), model)
    back = {r.doc_id: r for r in sentencepiece_codec.decoded(rows, model).collect()}
    for i, t in enumerate(texts):
        assert back[i].exact and back[i].text == (t or "")
        if "▁" not in (t or ""):
            assert back[i].token_ids == sp.encode(t or "")


def test_language_model_counts_and_probabilities(spark, near_copies):
    docs = table(spark, near_copies).withColumn("learn", F.col("doc_id") % 4 != 0)
    rows = backoff_lm.scored(docs, "learn").collect()
    tokens = [[*words(lower(t or "")), "\n"] for t in near_copies]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total, kinds = sum(count.values()), len(count)
    assert len(rows) == len(near_copies)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0


def backoff_chances(tokens, learn):
    """A function (context, token) -> probability, from plain counts of texts that each begin after an end."""
    count = Counter()
    for t in (t for t, used in zip(tokens, learn) if used):
        count.update((w,) for w in t)
        count.update(zip(["\n", *t], t))
        count.update(zip(["\n", *t], t, t[1:]))
    total, kinds = (sum(f(n) for g, n in count.items() if len(g) == 1) for f in (int, bool))

    def chance(context, w):
        if not context:
            return (count[w,] + 1) / (total + kinds + 1)
        prior = backoff_lm.PRIOR
        return (count[*context, w] + prior * chance(context[1:], w)) / (count[context] + prior)
    return chance, {g[0] for g in count if len(g) == 1}


def text_score(chance, t):
    return sum(math.log10(chance(tuple(["\n", *t][max(0, i - 1):i + 1]), w)) for i, w in enumerate(t))


def test_language_model_equals_plain_backoff(spark, near_copies):
    tokens = [[*words(lower(t or "")), "\n"] for t in near_copies]
    chance, known = backoff_chances(tokens, [i % 4 != 0 for i in range(len(tokens))])
    for context in [(), ("\n",), tuple(tokens[-1][:2]), tuple(tokens[-1][3:5]), ("never", "seen")]:
        assert math.isclose(sum(chance(context, w) for w in [*known, "never seen"]), 1, rel_tol=1e-9)
    docs = table(spark, near_copies).withColumn("learn", F.col("doc_id") % 4 != 0)
    for parts in (1, 5):
        for r in backoff_lm.scored(docs.coalesce(1) if parts == 1 else docs.repartition(parts).checkpoint(), "learn").collect():
            assert math.isclose(r.score, text_score(chance, tokens[r.doc_id]), rel_tol=1e-9)


def test_language_model_keeps_rare_ngrams_of_a_large_corpus(spark):
    rng = random.Random(5)
    names = [f"{w}{i}" for w in WORDS for i in range(400)]
    texts = [" ".join(rng.choices(names, k=3000)) for _ in range(400)]          # 1.2 million words, nearly all pairs unique
    texts += texts[:2]
    docs = table(spark, texts).withColumn("learn", F.col("doc_id") < 400)
    tokens = [[*t.split(), "\n"] for t in texts]
    chance, _ = backoff_chances(tokens, [i < 400 for i in range(len(texts))])
    found = {r.doc_id: r for r in backoff_lm.scored(docs, "learn").collect()}
    for i in (0, 7, 200, 401):
        assert math.isclose(found[i].score, text_score(chance, tokens[i]), rel_tol=1e-9)
    assert found[401].score == pytest.approx(found[1].score) and found[401].score > found[401].base_score


def test_language_stage_uses_the_predicted_language(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    docs = spark.read.parquet(root + "/documents.parquet").where("lang is not null").withColumn("known", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang"))).withColumn("c0", F.lit(1))
    first = docs.agg(F.min("known")).first()[0]
    filled = corpus_pipeline.known_language(spark, docs, root)
    assert filled.columns == docs.columns and filled.where("lang is null").isEmpty()
    guessed = filled.where("doc_id % 5 = 0")
    assert guessed.where("lang = known").count() >= 0.97 * guessed.count() > 0
    one = corpus_pipeline.known_language(spark, docs, root, wanted=[first])
    assert one.where(F.col("known") == first).count() >= 0.97 * one.count() > 0


def test_repeated_ids_lose_no_text(spark):
    c, u = " ".join(prose(800, 90)), " ".join(prose(801, 90))
    rows = [(1, c), (2, c), (2, u), (7, u + " more"), (8, "short text"), (8, "short text"), (None, c), (9, None), (9, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, _row string")
    out = corpus_pipeline.one_of_similar(spark, docs, "")
    assert out.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter(
        [(1, c), (2, u), (8, "short text"), (None, c), (9, None), (9, None), (3, "")])


def test_pipeline_keeps_clean_documents_and_bears_empty_tables(spark, data_dir, scratch):
    texts = [None, "123", *(" ".join(prose(s, 80)) for s in range(200, 208))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "more") for i, t in enumerate([*texts, texts[-1]])],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
    root = folder(data_dir, "sf0.001")
    for rows, kept in ((docs, set(range(2, 10))), (docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, root)
            assert name == "tokens" or out.columns == docs.columns
            path = os.path.join(scratch, f"{len(kept)}-{name}")
            out.write.parquet(path)
            rows = spark.read.parquet(path)
        assert {r.doc_id for r in rows.collect()} == kept


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_operators_bear_tables_without_words(spark, texts):
    docs = table(spark, texts)
    assert ngram_join.linked_documents(docs).count() == len(texts)
    assert backoff_lm.scored(docs.withColumn("learn", F.lit(True)), "learn").count() == len(texts)
    assert sharding.assigned(docs, 3)[0].count() == len(texts)
    assert substring_dedup.without_repeats(docs).count() == len(texts)
