"""Corpus tools against brute-force versions and exact round trips. All texts are made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kakeibo.llm import fuse_filter, warc
from kakeibo.llm.embeddings import near_duplicate_embeddings
from kakeibo.llm.exact_duplicates import exact_duplicates
from kakeibo.llm.graph import connected_components
from kakeibo.llm.language import fit_languages, identify_languages
from kakeibo.llm.mixing import mix, mixed_documents, permuted, source_targets
from kakeibo.llm.near_duplicates import near_duplicates
from kakeibo.llm.packing import pack, piece_lengths
from kakeibo.llm.quality import fit_quality, good_documents, score_quality
from kakeibo.llm.sharding import shard
from kakeibo.llm.toxicity import fit_toxicity, tag_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, score string, component_id string, words int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(draw: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, short, blank, null and very long texts, and ids that are null or repeated."""
    draw = random.Random(5)
    out: list[tuple[int | None, str | None]] = []
    for group in range(12):
        words = sentence(draw, 120).split()
        for copy in range(5):
            changed = list(words)
            for at in draw.sample(range(120), copy):
                changed[at] = "changed"
            out.append((len(out), " ".join(changed)))
        out.append((len(out), " ".join(words).upper()))
    odd = [None, "", " \t\n", "one", "One", "two words", "É é", "nul\x00byte", sentence(draw, 30_000), "a b c d e", "a b c d e a b c d e", "x " * 50]
    out += [(len(out) + k, text) for k, text in enumerate(odd)]
    return out + [(None, "no id"), (None, None), (3, out[3][1]), (3, out[3][1])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if k % 7 == 0 else "xx", None if k % 5 == 0 else f"s{k % 3}", None, "a", None, "b", k) for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SHAPE)


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_paths_stars_and_loops(spark):
    draw = random.Random(1)
    links = [(k, k + 1) for k in range(100, 160)] + [(200, k) for k in range(201, 260)] + [(5, 5)]
    links += [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(60)]
    want = groups(links, sorted({x for e in links for x in e}))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: c for n, c in want.items() if any(n in e and e[0] != e[1] for e in links)}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in texts():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(links, ids)
    got = near_duplicates(docs, 0.85).collect()
    assert len(got) == len(texts())
    for r in got:
        assert r.component_id == want.get(r.doc_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])
        assert r.kept == (r.doc_id == r.component_id)


def test_links_in_a_dense_region_equal_brute_force(spark):
    """Versions of one text, most of which are just too different for a link and meet only through a few others."""
    draw = random.Random(11)
    base, rows, sets = sentence(draw, 200).split(), [], []
    for k in range(300):
        words = list(base)
        for at in draw.sample(range(10, 190), 1 if k % 60 == 7 else 2 + k % 2):
            words[at] = f"new{k}"
        rows.append((k, " ".join(words)))
        sets.append({tuple(words[i : i + 5]) for i in range(196)})
    links = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(links, list(range(300)))
    assert 10 < len(set(want.values())) < 290
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 0.85).collect()
    assert {r.doc_id: r.component_id for r in got} == want


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 50_000])
def test_fuse_filter_misses_no_key(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    stored = fuse_filter.build(keys)
    assert fuse_filter.contains(stored, keys).all()
    others = np.random.default_rng(n + 1).integers(0, 2**63, 20_000, dtype=np.uint64)
    assert fuse_filter.contains(stored, others).mean() < 0.01


def test_exact_duplicates_across_snapshot_and_batch(docs):
    old = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    got = exact_duplicates(docs.filter(old), docs.filter(~old)).collect()
    same: dict[str, list] = {}
    for i, text in texts():
        same.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(i)
    assert len(got) == len(texts())
    for r in got:
        ids = same[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)


def test_shards_are_even_and_slots_gapless(spark, docs):
    rows = shard(docs, 4).collect()
    assert len(rows) == len(texts()) and {r.size - 16 for r in rows} == {len((t or "").encode()) for _, t in texts()}
    for k in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "the same text").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r.total for r in shard(copies, 5).groupBy("shard").agg(F.sum("size").alias("total")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 120


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 10, "b": 500, "c": 1000, "d": 20, None: 300, "e": 0}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()}
    names, weights = ["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    while True:  # give out the shares, cap, and give out again what is left
        left = sum(sizes.values()) - sum(target[x] for x in names if x not in open_)
        total = sum(w for x, w in zip(names, weights) if x in open_)
        for x, w in zip(names, weights):
            if x in open_:
                target[x] = left * w / total
        over = {x for x in open_ if target[x] > 3 * sizes[x]}
        if not over:
            break
        target |= {x: 3.0 * sizes[x] for x in over}
        open_ -= over
    assert got == pytest.approx(target)


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_permutation_is_one_to_one(spark, n):
    got = [r.x for r in spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit("seed")).alias("x")).collect()]
    assert sorted(got) == list(range(n))


def test_mix_meets_targets_and_repeats(docs):
    rows = mix(docs).toPandas()
    assert rows.row_id.nunique() == len(texts())
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    by_doc = rows.groupby("row_id").agg(taken=("taken", "sum"), size=("size", "first"))
    assert (by_doc.taken <= 3 * by_doc["size"]).all()
    again = mix(docs.repartition(5)).groupBy("doc_id").agg(F.sum("taken").alias("n")).toPandas().set_index("doc_id").n
    assert again.loc[range(60)].sum() == rows[rows.doc_id < 60].taken.sum()


def test_mixed_documents_hold_stretches_of_their_texts(docs):
    known = {k: t for k, (_, t) in enumerate(texts())}
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    rows = rows.collect()
    assert all(r.text in known[r.words] and r.n_chars == len(r.text) for r in rows)
    taken = {r.source: r.n for r in mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {s: sum(len(WORD.findall(r.text)) for r in rows if r.source == s) for s in taken}


def test_repeated_rows_are_mixed_one_by_one(spark):
    """Three equal rows and three without an id keep their places: each gives its words once or more, none is multiplied."""
    rows = [(7, "a b c", "s")] * 3 + [(None, f"x{k} y z", "s") for k in range(3)]
    got = mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t, _ in rows)


def test_the_mix_reads_its_slots_from_files_of_known_size(docs):
    assert any("/slots-" in name for name in mix(docs).inputFiles())


def test_pack_restores_every_token(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marked = {9_000: "one<|endoftext|>two", 9_001: "<|endoftext|>", 9_002: " <|endoftext|> \n<|endoftex"}
    more = docs.sparkSession.createDataFrame(list(marked.items()), "doc_id bigint, text string")
    rows = pack(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(more), os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    assert rows.sequence_id.is_unique and (rows.sequence_id // 2**59 == np.log2(rows.length)).all()
    whole = {i: b"".join(x.sort_values("start").ids) for i, x in rows.groupby("doc_id")}
    for i, text in [*texts(), *marked.items()]:
        if i is not None:
            assert whole[i] == np.array([*known.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


@pytest.mark.parametrize("n", [1, 2, 3, 2047, 2048, 2049, 9999])
def test_pieces_are_powers_of_two(n):
    lengths = piece_lengths(n)
    assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 2048 for x in lengths)


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", "", None, "a\r\n\r\nb", "WARC/1.1\r\n\r\n", "<p>é</p>", "x" * 100_000, "tail\r\n"]
    pages = spark.createDataFrame([(k, None if k == 1 else f"http://example.com/{k}\r\nX: y", h, 7) for k, h in enumerate(html)], "page_id bigint, url string, html string, digest int")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, folder)
    found = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(found) == len(html)
    for r in found:
        page = int(re.search(r"page-id: (\d+)", r.metadata.fields)[1])
        payload = (html[page] or "").encode()
        newest = max(k for k, h in enumerate(html) if (h or "").encode() == payload)
        assert r.request.concurrent_to == r.metadata.concurrent_to == r.response.record_id
        assert r.response.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.response.payload_length == len(payload)
        assert r.response.record_type == ("response" if page == newest else "revisit")
        assert r.response.payload == (payload if page == newest else None)


def test_pages_that_share_an_id_or_have_none_are_all_archived(spark, scratch_dir):
    rows = [(1, "http://example.com/a", "x"), (1, "http://example.com/b", "x"), (1, "http://example.com/b", "y"), (None, "http://example.com/c", "z"), (None, None, "x")]
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, html string"), folder)
    found = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(found) == 5 and sorted(r.response.record_type for r in found) == ["response"] * 4 + ["revisit"]


def test_a_first_batch_is_spread_over_buckets(docs, nothing, monkeypatch):
    import kakeibo.llm.exact_duplicates as duplicates

    monkeypatch.setattr(duplicates, "KEYS_PER_BUCKET", 10)
    whole = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs, nothing).collect()}
    got = exact_duplicates(nothing, docs)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got.collect()} == whole


def test_marginals_equal_an_enumeration_of_all_labellings():
    from itertools import product

    from kakeibo.llm.toxicity import marginals

    draw, field = random.Random(6), np.array([-2.0, 1.5, -1.0, 0.3, 0.8])
    for _ in range(30):
        n = draw.randint(1, 8)
        places = sorted(draw.sample(range(n), draw.randint(1, n)))
        evidence = {p: draw.uniform(0, 3) for p in places}
        total, toxic = 0.0, dict.fromkeys(places, 0.0)
        for labels in product((0, 1), repeat=n):
            step = sum({(0, 1): field[2], (1, 0): field[3], (1, 1): field[4]}.get(pair, 0.0) for pair in zip((0, *labels), labels))
            weight = np.exp(step + sum(field[0] + field[1] * evidence.get(k, 0.0) for k in range(n) if labels[k]))
            total += weight
            for p in places:
                toxic[p] += weight * labels[p]
        got = marginals(field, np.array(places), np.array(list(evidence.values())), np.array([0, len(places)]), np.array([n]))
        assert got == pytest.approx([toxic[p] / total for p in places])


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 20))
    rows = [(k, int(k % 2), (centres[k % 12] + 0.22 * draw.standard_normal(20)).tolist()) for k in range(300)]
    rows += [(300 + k, 0, rows[0][2]) for k in range(4)] + [(310, None, rows[0][2]), (311, 0, None), (312, 0, []), (313, 0, [0.0] * 20)]
    rows += [(314, 0, [float("nan")] * 20), (315, 0, [None] * 20), (316, 0, [1.0, 2.0]), (317, 0, [2.0, 4.0]), (None, 0, rows[0][2]), (318, 0, [x * 1e200 for x in rows[0][2]])]
    usable = {i: (label, np.array(v)) for i, label, v in rows if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: (label, v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())) for i, (label, v) in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][0] == unit[b][0] and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= 0.93]
    want = groups(links, [r[0] for r in rows if r[0] is not None])
    got = near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>"), 0.93).collect()
    assert len(got) == len(rows) and len(links) > 1000
    for r in got:
        assert r.component_id == want.get(r.vec_id)
        assert r.n_links == sum(r.vec_id in pair for pair in links)


def labelled(spark, mark):
    draw = random.Random(9)
    return spark.createDataFrame([(k, *mark(k, draw)) for k in range(900)], "doc_id bigint, text string, label int")


def test_quality_from_positives_only(spark, docs):
    """Junk, a fifth of all texts, shouts or repeats itself; the fit never sees a text known to be junk."""
    junk = lambda text, k: text.upper() + "!!" if k % 2 else " ".join(w for w in text.split()[:5] for _ in range(12))
    rows = labelled(spark, lambda k, d: (sentence(d, 60) if k % 5 else junk(sentence(d, 60), k), int(k % 5 > 0)))
    model = fit_quality(rows, rows.filter("label = 1 and doc_id % 3 = 0"))
    assert 0.7 < model.prior < 0.9
    found = score_quality(rows, model).join(rows, "doc_id").filter("doc_id % 3 != 0").toPandas()
    assert ((found.score >= 0.3) == (found.label == 1)).mean() > 0.97
    assert score_quality(docs, model).filter("score between 0 and 1").count() == len(texts())
    assert good_documents(docs, model, 0.0).exceptAll(docs).count() == 0


def test_toxic_spans_on_held_out_texts(spark, docs):
    """Two made-up words stand for insults."""
    rows = labelled(spark, lambda k, d: (sentence(d, 40) + (" Zork, " + sentence(d, 5) + " quux." if k % 4 == 0 else ""), int(k % 4 == 0)))
    model = fit_toxicity(rows.filter("doc_id % 3 != 0"), rows.filter("doc_id % 3 != 0").select("doc_id", F.col("label").alias("toxic")))
    found = tag_toxicity(rows, model).join(rows, "doc_id").filter("doc_id % 3 = 0").collect()
    for r in found:
        assert (r.score >= 0.7) == (r.label == 1)
        assert [r.text[x.start : x.end] for x in r.spans] == (["Zork", "quux"] if r.label else [])
    assert tag_toxicity(docs, model).filter("score < 0.5").count() == len(texts())


def test_languages_of_mixed_texts(spark, docs):
    """Languages of three alphabets, two of them sharing a script."""
    letters = ["abcdefgh", "mnopqrst", "абвгдежз"]
    rows = labelled(spark, lambda k, d: (sentence(d, 30, letters[k % 3]), k % 3)).withColumn("lang", F.concat(F.lit("l"), "label"))
    model = fit_languages(rows.filter("doc_id % 4 != 2"))
    found = identify_languages(rows, model).join(rows, "doc_id").filter("doc_id % 4 = 2")
    assert found.filter("lang_pred != lang").count() == 0
    draw = random.Random(2)
    parts = [sentence(draw, 10, x) for x in letters]
    mixed = spark.createDataFrame([(1, f"{parts[0]}. {parts[1]}, {parts[2]} {sentence(draw, 20, letters[1])}"), (2, "123 ?!"), (3, None), (4, "— €")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in identify_languages(mixed, model).collect()}
    text = mixed.first().text
    assert [x.lang for x in rows[1].spans] == ["l0", "l1", "l2", "l1"] and rows[1].lang_pred == "l1"
    assert [text[x.start : x.end] for x in rows[1].spans][:3] == parts
    assert {rows[k].lang_pred for k in (2, 3, 4)} == {"und"}
    assert identify_languages(docs, model).count() == len(texts())


def test_empty_tables(spark, nothing, scratch_dir):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [
        near_duplicates(nothing),
        exact_duplicates(nothing, nothing),
        shard(nothing),
        mix(nothing),
        mixed_documents(nothing),
        pack(nothing, tokenizer),
        score_quality(nothing, fit_quality(nothing, nothing)),
        tag_toxicity(nothing, fit_toxicity(nothing, labels)),
        identify_languages(nothing, fit_languages(nothing)),
        near_duplicate_embeddings(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")),
    ]
    assert [x.count() for x in results] == [0] * len(results)
    folder = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert warc.captures(warc.read_records(spark, folder)).count() == 0
