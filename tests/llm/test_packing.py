import random

from landverdict.llm import packing


def plain_best_fit(lengths, sources, clusters, capacity):
    """Look at every bin for each document."""
    bins, placed = [], {}
    for doc in sorted(range(len(lengths)), key=lambda d: (-(lengths[d] % capacity), d)):
        rest = lengths[doc] % capacity
        if not rest and lengths[doc]:
            continue
        fits = lambda b: b["room"] >= rest and not (sources[doc] is not None and sources[doc] in b["sources"]) and not (clusters[doc] is not None and clusters[doc] in b["clusters"])
        best = min((b["room"] for b in bins if fits(b)), default=None)
        placed[doc] = capacity if best is None else best
        own = next((b for b in bins if best is not None and b["room"] == best and fits(b)), None)
        if own is None:
            own = {"room": capacity, "sources": set(), "clusters": set()}
            bins.append(own)
        own["room"] -= rest
        own["sources"].add(sources[doc])
        own["clusters"].add(clusters[doc])
    return placed


def test_each_document_goes_to_the_tightest_compatible_bin():
    rng = random.Random(2)
    for _ in range(30):
        count, capacity = rng.randint(0, 60), rng.choice([7, 50])
        lengths = [rng.randint(0, 2 * capacity) for _ in range(count)]
        sources = [rng.choice([None, "a", "a", "b", "c"]) for _ in range(count)]
        found, bins = packing.pack(lengths, sources, [None] * count, capacity)
        rooms = {}
        content = {}
        for doc, start, length, number, offset in found.tolist():
            assert offset == content.setdefault(number, [0, []])[0] and offset + length <= capacity
            content[number][0] += length
            content[number][1].append(doc)
            if length < capacity:
                rooms[doc] = capacity - offset
        assert len(content) == bins
        assert sum(n for n, _ in content.values()) == sum(lengths)
        for _, docs in content.values():
            own = [sources[d] for d in docs if sources[d] is not None]
            assert len(own) == len(set(own))
        first = next(iter(rooms), None)
        if first is not None:
            assert rooms[first] == plain_best_fit(lengths, sources, [None] * count, capacity)[first]


def test_room_chosen_is_the_smallest_without_conflict():
    rng = random.Random(3)
    bins, state = packing.OpenBins(40), {}
    for _ in range(600):
        length, bits = rng.randint(0, 25), rng.choice([0, 2, 4, 6, 8, 16])
        fitting = [room for room, taken in state.values() if room >= length and not taken & bits]
        number, offset = bins.place(length, bits)
        room = 40 - offset
        assert room == min(fitting, default=40)
        taken = state.get(number, (40, 0))
        assert taken[0] == room and not taken[1] & bits
        state[number] = (room - length, taken[1] | bits)


def test_packs_every_token_once(spark, tokenizer_file):
    rows = [(k, "s" if k % 3 else str(k), "word " * (k % 50), 0) for k in range(300)] + [(500, None, None, 1), (501, None, "", 1), (None, "s", "long " * 5000, 1), (7, "s", "word " * 7, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, sequence_id int")
    lengths = packing.token_lengths(docs, tokenizer_file)
    found = packing.pack_documents(lengths, 64, window=100).toPandas()
    assert found.n_tokens.sum() == sum(len((text or "").split()) + 1 for _, _, text, _ in rows)
    assert (found.groupby("sequence_id").n_tokens.sum() <= 64).all()
    assert len(found[found.doc_id == 7]) == 2 and len(found[found.doc_id.isna()]) == -(-5001 // 64)
    own = found.merge(lengths.toPandas()[["doc_id", "source", "cluster"]].drop_duplicates(), on="doc_id")
    whole = own[own.source.notna()].drop_duplicates(["sequence_id", "doc_id", "doc_start"])
    assert not whole.duplicated(["sequence_id", "source"]).any() and not whole.duplicated(["sequence_id", "cluster"]).any()
    assert packing.pack_documents(lengths.where("false"), 64).count() == 0


def test_near_copies_from_different_sources_never_share_a_sequence(spark, tokenizer_file):
    rng = random.Random(5)
    words = lambda count: [rng.choice("abcdefghij") + str(rng.randint(0, 999)) for _ in range(count)]
    rows = []
    for group in range(12):  # made-up texts: each group has one text, each copy with another passage changed
        text = words(300)
        for copy in range(4):
            at = 70 * copy
            rows.append((4 * group + copy, f"s{4 * group + copy}", " ".join(text[:at] + words(10) + text[at + 10 :])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    lengths = packing.token_lengths(docs, tokenizer_file)
    capacity = 4 * max(r.n_tokens for r in lengths.collect())
    found = packing.pack_documents(lengths, capacity, signature_col="signature").toPandas()
    assert len(found) == len(rows) and found.sequence_id.nunique() < len(rows)
    assert not found.assign(group=found.doc_id // 4).duplicated(["sequence_id", "group"]).any()
