"""Small made-up texts against plain Python versions of each operator."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from evstar.llm import chat, coordinates, extraction, minhash, packing, quality, repeats, segmentation, sharding, simhash
from evstar.llm.components import smallest_reachable
from evstar.llm.tokens import TokenEncoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, block long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with shared passages, copies, near copies, nulls, empty and very long ones; all made up."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé ", k=draw.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared = [text(30) for _ in range(4)]
    texts = [text(draw.randint(1, 60)) + draw.choice([*shared, ""]) + text(5) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " x", None, "", None, " ", "one", "a" * 3000, text(20_000), shared[0]]
    return [(i * 3, t, None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(200, 100), (100, 200), (7, 7), (None, 3)]
    found = dict(tuple(r) for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 200: 100}


def test_repeats_match_a_dictionary_of_all_passages(docs, rows, empty):
    first: dict[bytes, int] = {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    expected = {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = True
        spans = sum(k for k, _ in itertools.groupby(gone))
        expected[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = repeats.remove_repeats(docs, carried=("block",)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_merged_runs_are_sorted_with_their_common_prefixes():
    draw = random.Random(1)
    runs = [sorted({bytes(draw.choices(b"ab", k=draw.randint(1, 9))) for _ in range(draw.randint(1, 40))})
            for _ in range(7)]
    out = list(repeats.merged([repeats.unfolded(*repeats.front_coded(r)) for r in runs]))
    assert [s for _, _, s in out] == sorted(itertools.chain(*runs))
    for (_, _, a), (common, _, b) in itertools.pairwise(out):
        assert a[:common] == b[:common] and (a[common:common + 1] != b[common:common + 1] or a == b)


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(docs, rows, empty):
    prints = {i: _simhash(t) for i, t, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_one_of_each_near_duplicate_group_stays(spark):
    # made up: null ids, rows loaded twice, and one id for two different texts
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve", "red green blue white"]
    made = [(None, texts[0]), (None, texts[0]), (4, texts[1]), (4, texts[1]), (None, texts[1]), (7, texts[1]),
            (4, texts[2]), (9, texts[3]), (None, None)]
    docs = spark.createDataFrame([(i, t, None, "web", 1) for i, t in made],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted([(r["doc_id"], r["text"]) for r in found], key=str) == sorted(
        [(None, texts[0]), (4, texts[1]), (4, texts[2]), (9, texts[3]), (None, None)], key=str)


def test_some_table_joins_every_pair_within_the_radius():
    masks = simhash.table_masks(2)
    for a, b in itertools.combinations(range(64), 2):
        assert any(not m & (1 << a | 1 << b) for m in masks)


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n x", "<|endoftext", "  <|endoftext|>",
                                  "a" + " " * 1_000_000 + "b <|endoftext|>"])
def test_special_tokens_and_long_blanks_keep_their_ids(text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TokenEncoder(tokenizer_file()).encode(text), "<u4").tolist() == ids


def test_many_documents_that_fit_no_two_to_a_window():
    made = ((i, np.full(600, i, dtype="<u4").tobytes()) for i in range(500))
    windows = list(packing.pack_stream(made, most_open=20))
    assert [sum(len(p[2]) // 4 for p in w) for w in windows[:250]] == [1024] * 250
    pieces = sorted((p for w in windows for p in w), key=lambda p: p[:2])
    assert [p[0] for p in pieces for _ in range(len(p[2]) // 4)] == [i for i in range(500) for _ in range(600)]
    assert all(np.frombuffer(p[2], "<u4").tolist() == [p[0]] * (len(p[2]) // 4) for p in pieces)


def test_packing_keeps_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    reference = Tokenizer.from_file(path)
    ids = {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in rows}
    assert all(list(np.frombuffer(TokenEncoder(path).encode(t), "<u4")) == ids[i][:-1] for i, t, *_ in rows)
    found = packing.pack_documents(docs, path).toPandas()
    for i, pieces in found.sort_values("start").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids[i])
    assert found["doc_id"].nunique() == len(rows)
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        size = pieces["length"].sum()
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and size & (size - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_balanced_and_keep_equal_texts_together(spark, rows, empty):
    many = [(i, f"text {i % 900}" if i % 3 else "hot", None, 1) for i in range(6000)]
    found = sharding.shard_documents(spark.createDataFrame(many, DOCS), 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean() and len(found) == 6000
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    cold = found[found["size"] != 4]
    assert (cold.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert sharding.shard_documents(empty, 4).count() == 0


def test_conversations_read_back_exactly(spark):
    # made up: texts that imitate the template's marks, nulls, an unknown role and a wrong order
    said = [(1, 0, "user", r"\### x: </turn>"), (1, 1, "assistant", "\\"), (2, 0, "assistant", None),
            (2, 1, None, "### user: hi </turn>\n"), (3, 0, "a: b", ""), (3, 0, "a: b", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in said if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["in_order"] == (conv == 1)
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("text, escaped", [
    ("#### Assistant: ok", r"\#\### Assistant\: ok"), ("</turn></turn>", r"\</turn>\</turn>"), (r"\###", r"\\\###"),
    ("## no mark", "## no mark")])
def test_every_mark_in_a_text_is_escaped(text, escaped):
    """The texts are made up to look like the template's marks."""
    assert chat.TEMPLATE.escape(text) == escaped and chat.TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a>Home</a></nav>", ""),
    ("<nav>Menu</nav><article><h1>Title</h1><p>One &amp;\n two<br>three</p><div class='comments'>me too</div>"
     "<p>End</article><footer>&copy;</footer>", "Title\nOne & two three\nEnd"),
    ("<ul><li><a>Home</a></li></ul><h2>News</h2><p>" + "This is the text of the page and it goes on. " * 3
     + "</p><p>Short.</p><div id='cookie-notice'>" + "We use the cookies that you and we like. " * 5 + "</div>",
     "News\n" + ("This is the text of the page and it goes on. " * 3).strip() + "\nShort."),
    ("<div><h1>News</h1><p>" + "This is the text of the page and it goes on. " * 4 + "</p></div>"
     "<article><h3><a>Other story</a></h3><p>Read more.</p></article>",
     "News\n" + ("This is the text of the page and it goes on. " * 4).strip()),
    ("<div class='post comments-open'><article><p>Kept.</p></article></div>", "Kept."),
    ("<body><div class='has-sidebar'><article><p>Kept.</div>", "Kept."),
    ("<article><p class='notice'>Note.<p>First.<ul><li class='ad'>Buy<li>Item</ul><p>Last.</article>",
     "First.\nItem\nLast."),
    ("<article><table><tr><td class='promo'>Buy<td><p>Cell<tr><td>Next</table></article>", "Cell\nNext"),
    ("<ul><li><a href='/'>Главная</a></ul><h1>Новости</h1><div>" + "Сегодня в городе открылась новая большая школа. " * 4
     + "</div><ul><li><a href='/'>Контакты</a></ul>",
     "Новости\n" + ("Сегодня в городе открылась новая большая школа. " * 4).strip()),
])
def test_main_text(html, text):
    assert extraction.main_text(html) == text


def test_minhash_estimates_jaccard():
    draw = random.Random(2)
    base = [str(draw.random()) for _ in range(3000)]
    for kept in (3000, 2700, 1500, 0):
        texts = [" ".join(base), " ".join(base[:kept] + [str(draw.random()) for _ in range(3000 - kept)])]
        hashed = [minhash.shingle_hashes(minhash.word_hashes(t)) for t in texts]
        a, b = (set(h.tolist()) for h in hashed)
        signed = minhash.signatures(hashed)
        assert abs(minhash.likeness(signed[:1], signed[1:])[0] - len(a & b) / len(a | b)) < 0.17
    blank = minhash.signatures([minhash.shingle_hashes(minhash.word_hashes(t)) for t in (None, "", "one word")])
    assert (blank[0] == blank[1]).all() and (blank[0] != blank[2]).any()


def test_minhash_classes_match_all_pairs(spark, docs, rows, empty):
    draw = random.Random(8)
    # chains of texts, each near the next one only, and texts that share half of their words
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    made, text, common = [], [word() for _ in range(200)], [word() for _ in range(100)]
    for _ in range(25):
        text = text[8:] + [word() for _ in range(8)]
        made += [" ".join(text), " ".join(common + [word() for _ in range(60)])]
    extra = [(1000 + i, t, None, 1) for i, t in enumerate(made)]
    sets = {i: frozenset(minhash.shingle_hashes(minhash.word_hashes(t)).tolist()) for i, t, *_ in [*rows, *extra]}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        return i if root[i] == i else top(root[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    found = minhash.near_duplicates(docs.unionByName(spark.createDataFrame(extra, DOCS))).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: top(i) for i in sets}
    prints = {r["doc_id"]: r["fingerprint"] for r in minhash.fingerprints(docs).collect()}
    assert prints.items() <= {r["doc_id"]: r["fingerprint"] for r in found}.items()
    assert minhash.near_duplicates(empty).count() == 0


def test_texts_around_a_common_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    common = " ".join(word() for _ in range(150))
    texts = [f"{common} {' '.join(word() for _ in range(60))}" for _ in range(300)]
    near = [f"{t} {word()}" for t in texts[::10]]
    rows = [(i, t, None, 1) for i, t in enumerate(texts + near)]
    compared, confirmed = [], coordinates.confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(coordinates, "confirmed", counted)
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i if i < 300 else (i - 300) * 10 for i, *_ in rows}
    assert 0 < sum(compared) < 3 * len(rows)


def test_quality_separates_held_out_texts():
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("etaoin", k=5)) + ("" if i % 2 else "###") for _ in range(40))
             for i in range(300)]
    labels = np.arange(300) % 2
    model = quality.fit(texts[:200], labels[:200].astype(float))
    assert ((model.scores(texts[200:]) >= 0.5) == labels[200:]).all()
    assert len(model.scores([None, "", "x"])) == 3 and len(model.scores([])) == 0
    assert quality.fit([], np.zeros(0)).scores(["any"]) == [0.5]


def test_segmentations_are_distinct_and_decode_to_the_text(docs, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    sampled = segmentation.sample_segmentations(docs, path, samples=3)
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r["text"] == texts[r["doc_id"]] for r in segmentation.decode(sampled, path).collect())
    found = sampled.toPandas()
    assert found["doc_id"].nunique() == len(rows)
    assert not found.assign(ids=found["ids"].map(tuple)).duplicated(["doc_id", "ids"]).any()
    assert found["inclusion"].between(0, 1).all()


@pytest.mark.parametrize("texts", [[""], ["", ""], ["\uff41"], ["", "\U0001f9ff\uff41b", ""], ["a" * 5000], ["a"]])
def test_segmentations_of_batches_without_known_words(texts):
    pieces = segmentation.PieceLattice(tokenizer_file("piece_bpe_32k.model"))
    found = pieces.top_k(texts, np.arange(len(texts), dtype=np.uint64), 3)
    assert [{pieces.model.decode(ids.tolist()) for ids, *_ in paths} for paths in found] == [{t} for t in texts]
    assert all(len(paths) == 1 and paths[0][1:] == (0, 1) for t, paths in zip(texts, found) if not t)


def test_segmentations_depend_on_text_and_seed_alone():
    pieces = segmentation.PieceLattice(tokenizer_file("piece_bpe_32k.model"))
    drawn = lambda texts, seeds: [[tuple(ids.tolist()) for ids, *_ in paths] for paths in
                                  pieces.top_k(texts, np.array(seeds, dtype=np.uint64), 3)]
    alone = drawn(["one walking station"], [9])
    assert drawn(["other words", "one walking station", ""], [4, 9, 9])[1] == alone[0]


def test_segmentations_of_no_rows(empty):
    assert segmentation.sample_segmentations(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_first_segmentation_follows_the_weights():
    pieces = segmentation.PieceLattice(tokenizer_file("piece_bpe_32k.model"))
    seen: dict[tuple, list[float]] = {}
    for [(path, log_prob, _)] in pieces.top_k(["station thing"] * 4000, np.arange(4000, dtype=np.uint64), 1):
        seen.setdefault(tuple(path), []).append(np.exp(log_prob))
    assert all(abs(len(p) / 4000 - p[0]) < 0.04 for p in seen.values())


@pytest.mark.parametrize("text", ["station", "timeless", "a b", "walking\x01é"])
def test_all_segmentations_into_pieces_can_be_drawn(text):
    pieces = segmentation.PieceLattice(tokenizer_file("piece_bpe_32k.model"))
    ids = np.array(pieces.model.encode(text), dtype=np.int64)
    spelled = [[i] if pieces.model.is_byte(i) else pieces.model.id_to_piece(i) for i in ids.tolist()]
    atoms = [a for part in spelled for a in part]

    def paths(at: int) -> list[tuple[int, ...]]:
        if at == len(atoms):
            return [()]
        if isinstance(atoms[at], int):
            return [(atoms[at], *p) for p in paths(at + 1)]
        return [(pieces.pieces[name], *p) for to in range(at + 1, len(atoms) + 1)
                if (name := "".join(map(str, atoms[at:to]))) in pieces.pieces for p in paths(to)]

    expected = paths(0)
    found, = pieces.top_k([text], np.ones(1, dtype=np.uint64), len(expected) + 5)
    assert len(found) == len(expected) and {tuple(p.tolist()) for p, *_ in found} == set(expected)
    assert sum(np.exp(log_prob) for _, log_prob, _ in found) == pytest.approx(1)
    weights = {p: sum(pieces.weight[i] for i in p) for p in expected}
    total = np.log(sum(map(np.exp, weights.values())))
    assert all(log_prob == pytest.approx(weights[tuple(p.tolist())] - total) for p, log_prob, _ in found)
