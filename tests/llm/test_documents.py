"""Operators on documents against plain versions, on small tables with odd rows."""

import random
import re
import time

import numpy as np
from tempest.llm.components import components
from tempest.llm.languages import best_paths, fit_languages, keep_known_languages, label_languages
from tempest.llm.mixing import mix_sources
from tempest.llm.near_duplicates import near_duplicates
from tempest.llm.secrets import ALL_RULES, BASE_RULES, find_secrets, redact_secrets, required_pieces
from tempest.llm.shingles import shingle_sets

ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "x" * 200_000, "1 2 3 ... !!", "🙂 é ñ"]


def words(n, seed, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def plain_sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    return out


def near_texts():
    base = words(120, 1)
    texts = list(ODD_TEXTS) + ["ONE", " two\nwords "]
    for i in range(60):
        own = list(base)
        for at in random.Random(i).sample(range(120), i % 12):
            own[at] = f"new{i}-{at}"
        texts.append(" ".join(own))
    return texts + [" ".join(words(50, i)) for i in range(2, 20)] + [" ".join(base)] * 5


def test_near_duplicates_match_all_pairs(make_docs):
    texts = near_texts()
    sets = plain_sets(texts)
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates(make_docs(texts)).collect()}
    assert {i: got[i]["component_id"] for i in got} == dict(enumerate(root))
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_repeated_rows_and_empty_table_of_near_duplicates(make_docs):
    docs = make_docs(["a b c d e f", "other text"])
    assert near_duplicates(docs.unionByName(docs)).count() == 4
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_words_hash_by_content():
    one, other = shingle_sets(["a" * 5000 + "b", "a" * 5000 + "c"])
    assert one[0] != other[0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_languages_on_held_out_words_and_odd_texts(make_docs):
    made = {"aa": "kalo miru sotane", "bb": "thrix wumpf jolch", "cc": "жалин бород съех"}
    r = random.Random(3)
    speak = lambda lang, n: " ".join(r.choice(made[lang].split()) for _ in range(n))
    langs = [r.choice(list(made)) for _ in range(90)]
    model = fit_languages(make_docs([speak(x, 30) for x in langs], lang=langs))
    texts = [speak("aa", 20), speak("bb", 20), speak("cc", 20), speak("aa", 30) + " " + speak("bb", 60), *ODD_TEXTS]
    got = {x["doc_id"]: x for x in label_languages(make_docs(texts), model).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["aa", "bb", "cc", "bb"]
    assert [s["lang"] for s in got[3]["spans"]] == ["aa", "bb"]
    assert [got[4 + i]["lang_pred"] for i in (0, 1, 2, 6)] == ["und"] * 4
    assert all(0 <= x["score"] <= 1 for x in got.values())
    kept = keep_known_languages(make_docs(texts), model)
    assert kept.columns == make_docs(texts).columns and kept.count() == len(texts) - 4
    assert sorted(r["doc_id"] for r in keep_known_languages(make_docs(texts), model, ["bb"], 0.6).collect()) == [1, 3]
    assert keep_known_languages(make_docs(texts), model, ["unknown"]).count() == 0
    nothing = fit_languages(make_docs(["x"]))
    assert label_languages(make_docs(["x"]), nothing).first()["lang_pred"] == "und"


def test_best_path_equals_trying_all_paths():
    from itertools import product
    random = np.random.default_rng(4)
    lengths = np.array([5, 0, 3, 6])
    scores = random.normal(0, 2, (14, 3)).astype(np.float32)
    path, at = best_paths(scores, lengths, 1.5), 0
    for n in lengths:
        own = scores[at:at + n]
        value = lambda p: sum(own[i, s] for i, s in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert n == 0 or np.isclose(value(path[at:at + n]), max(map(value, product(range(3), repeat=int(n)))))
        at += n


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)


def plain_secrets(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secrets_match_a_plain_scan(make_docs):
    # Credentials here are made up for the test.
    bits = ["password", "PASSWD", "secret", "token", "api_key", "apikey", ":", "=", " ", '"', "'", "abc", "abcdefgh12", "AKIA",
            "ABCDEFGHIJKL", "0123456789abcdef" * 2, "é", "🙂", "\n", ".", "x"]
    r = random.Random(5)
    texts = ODD_TEXTS + ["".join(r.choice(bits) for _ in range(r.randrange(25))) for _ in range(800)]
    docs = make_docs(texts)
    got = {x["doc_id"]: [(s["begin"], s["rank"], s["end"]) for s in x["secrets"] if s["rank"] < len(BASE_RULES)]
           for x in find_secrets(docs).collect()}
    assert got == {i: plain_secrets(t) for i, t in enumerate(texts)}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert find_secrets(clean).where("size(secrets) > 0").count() == 0
    untouched = {x["doc_id"]: x["text"] for x in clean.collect()}
    assert all(untouched[i] == t for i, t in enumerate(texts) if t is None or len(t) < 20)


def test_whole_private_keys_go(spark):
    # Keys made up for the test.
    body = "\n".join(["QUJD" * 16] * 12)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [f"a {begin}\n{body}\n{end} b", f"a {begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\n{end}\nb {begin}\n{body}\n{end}",
             f"a {begin}\n{body}\nwords go on", f"{begin} named only"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    clean = {r["doc_id"]: (r["text"], r["kinds"]) for r in redact_secrets(docs).collect()}
    assert clean == {0: ("a [secret] b", "own"), 1: ("a [secret]\nb [secret]", "own"), 2: ("a [secret]\nwords go on", "own"), 3: ("[secret] named only", "own")}


def test_cost_follows_the_number_of_matches(make_docs):
    taken = []
    for n in (10_000, 10_000, 100_000):
        docs = make_docs(["token=abcdefgh1 é " * n])
        begin = time.perf_counter()
        spans = find_secrets(docs).first()["secrets"]
        taken.append(time.perf_counter() - begin)
        assert len(spans) == n and (spans[-1]["begin"], spans[-1]["end"]) == (18 * (n - 1), 18 * (n - 1) + 15)
    assert taken[2] < 12 * taken[1] + 1


def test_required_pieces_hold_for_every_match():
    assert required_pieces("AKIA[A-Z0-9]{12,}") == {frozenset({"aki", "kia"})}
    assert required_pieces("[0-9a-f]{32,}") == {frozenset()}
    assert required_pieces("(foo|bar)?x") == {frozenset()}
    samples = {"assign": "API_KEY = 'abcdefgh1'", "github": "gho_" + "a" * 36, "slack": "xoxb-" + "1" * 12}
    for rule in ALL_RULES:
        if rule.kind in samples:
            low = samples[rule.kind].lower()
            assert re.search(rule.pattern, samples[rule.kind])
            assert any(all(p in low for p in pieces) for pieces in required_pieces(rule.pattern))


def plain_targets(sizes, most=3):
    order = sorted(x for x in sizes if x is not None) + [x for x in sizes if x is None]
    weight, total, full = {x: 1 + i % 3 for i, x in enumerate(order)}, sum(sizes.values()), set()
    while True:
        left, open_weight = total - sum(most * sizes[x] for x in full), sum(weight[x] for x in order if x not in full)
        more = {x for x in order if x not in full and left * weight[x] / open_weight > most * sizes[x]}
        if not more:
            return {x: most * sizes[x] if x in full else left * weight[x] / open_weight for x in order}
        full |= more


def test_mix_reaches_targets_and_repeats(make_docs):
    r = random.Random(6)
    source = [r.choice(["a", "a", "a", "a", "b", "c", "d", None]) for _ in range(900)] + ["tiny"]
    texts = [" ".join(["w"] * r.randrange(60)) for _ in source[:-3]] + [None, "", "one"]
    docs = make_docs(texts, source=source)
    rows = sorted(mix_sources(docs).collect())
    assert rows == sorted(mix_sources(docs.repartition(7)).collect())
    sizes = {}
    for row in rows:
        assert row["size"] == len((texts[row["doc_id"]] or "").split()) and 0 <= row["taken"] <= 3 * row["size"]
        sizes[source[row["doc_id"]]] = sizes.get(source[row["doc_id"]], 0) + row["size"]
    for name, target in plain_targets(sizes).items():
        own = [x for x in rows if source[x["doc_id"]] == name]
        assert all(abs(x["target"] - target) < 1e-6 and x["source_size"] == sizes[name] for x in own)
        assert abs(sum(x["taken"] for x in own) - target) <= 60
    assert mix_sources(docs.limit(0)).count() == 0


def test_preferred_documents_are_taken_more_often(make_docs):
    docs = make_docs(["a b c d"] * 600, source=["a"] * 300 + ["b"] * 300).selectExpr("*", "1 + doc_id % 2 as liked")
    taken = {0: 0, 1: 0}
    for x in mix_sources(docs, preference="liked").collect():
        taken[x["doc_id"] % 2] += x["copies"]
    assert taken[1] > 1.5 * taken[0]
