"""All keys, tokens and passwords here are made up by the test's own generator."""

import random
import string

import pytest

from gatehouse.llm import secrets
from tests.llm.helpers import babble, documents


def made_up(rng, kind):
    hexes, upper = "0123456789abcdef", string.ascii_uppercase + "234567"
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    return {
        "issued": lambda: ("", "AKIA" + draw(upper, 15) + "7", ""),
        "token": lambda: ('token = "', draw(hexes, 39) + "7", '"'),
        "password": lambda: ("password=", draw(hexes, 17) + "7", ""),
        "mail": lambda: ("", f"{draw(string.ascii_lowercase, 6)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", ""),
        "number": lambda: ("", draw("0123456789", 16), ""),
        "path": lambda: ("see ", f"docs/{draw(string.ascii_lowercase, 5)}/page{rng.randrange(99)}.html", ""),
        "item": lambda: ("", f"{draw(string.ascii_lowercase, 9)}-{2000 + rng.randrange(90)}", ""),
    }[kind]()


def corpus(seed, n):
    """Texts with one candidate each, and what is secret in them."""
    rng, texts, truth = random.Random(seed), [], []
    for i in range(n):
        kind = rng.choice(["issued", "token", "password", "mail", "number", "path", "item"])
        before, value, after = made_up(rng, kind)
        texts.append(f"{babble(rng, rng.randrange(1, 30))} {before}{value}{after} {babble(rng, rng.randrange(1, 30))}")
        truth.append(value if kind in ("issued", "token", "password") else None)
    return texts, truth


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.trained_on(documents(spark, corpus(1, 700)[0]))


def test_held_out_findings(spark, forest):
    texts, truth = corpus(2, 400)
    got = {r.id: r.value for r in secrets.find_secrets(documents(spark, texts, value="x", before=1), forest).collect()}
    assert sum(got.get(i) == t for i, t in enumerate(truth)) / len(truth) >= 0.98


def test_masks_every_copy_and_leaves_the_rest(spark, forest):
    _, key, _ = made_up(random.Random(5), "issued")
    texts = [None, "", "plain text", f"a {key} b {key}\n{key}", "x" * 50_000 + f" {key}", "call 4278905660903979 now"]
    docs = documents(spark, texts, features=1, label="y")
    got = secrets.mask_secrets(docs.union(docs), forest)
    assert got.columns == docs.columns
    rows = sorted((r.doc_id, r.text) for r in got.collect())
    assert rows == sorted([(i, t and t.replace(key, secrets.MASK)) for i, t in enumerate(texts)] * 2, key=lambda r: r[0])


def test_without_findings_of_both_kinds_only_clear_cases_count(spark):
    docs = documents(spark, ["nothing here", made_up(random.Random(6), "issued")[1]])
    assert secrets.trained_on(docs) is None
    assert [r.id for r in secrets.find_secrets(docs, None).collect()] == [1]
    assert secrets.find_secrets(docs.where("false"), None).collect() == []


def test_a_value_is_judged_at_each_of_its_places(spark, forest):
    """The value stands in plain words and inside a longer run before it is assigned."""
    value = made_up(random.Random(7), "password")[1]
    text = f"first {value} then zz{value}zz and password={value} end"
    docs = documents(spark, [text])
    places = {(r.value, r.before[-9:], r.after[:4]) for r in secrets.candidates(docs).collect()}
    assert places == {(value, "first ", " the"), (f"zz{value}zz", text.split("zz")[0][-9:], " and"), (value, "password=", " end")}
    for judge in (None, forest):
        assert value in [r.value for r in secrets.find_secrets(docs, judge).collect()]
        assert value not in secrets.mask_secrets(docs, judge).first().text


def test_rows_without_an_id_are_masked(spark, forest):
    key = made_up(random.Random(8), "issued")[1]
    docs = spark.createDataFrame([(None, f"a {key} b"), (None, "clean"), (1, f"c {key}"), (1, "clean too")], "doc_id long, text string")
    got = sorted(r.text for r in secrets.mask_secrets(docs, forest).collect())
    assert got == sorted([f"a {secrets.MASK} b", "clean", f"c {secrets.MASK}", "clean too"])


def test_keys_without_digits_and_passwords_of_any_kind(spark, forest):
    """The forest has seen none of these kinds."""
    key = "AKIA" + "QWERTYUIOPASDFGH"
    cases = {
        f"the key {key}. Next": key,
        f"see docs/{key} there": key,
        "password=correcthorsebattery and": "correcthorsebattery",
        "my passwd: Ab1, then": "Ab1",
        "DB1_ACCESS_PASSWORD=Tr!ck#y$1%&x end": "Tr!ck#y$1%&x",
        '{"password": "two words é", "n": 1}': "two words é",
        "http://h/?token=abcdef&page=2": "abcdef",
        "pwd = 'x\\Ey' x": "x\\Ey",
        "token=" + "q" * 70 + "7": "q" * 70 + "7",
        "password=cat concatenates a cat": "cat",
    }
    docs = documents(spark, list(cases))
    for judge in (None, forest):
        got = {(r.id, r.value) for r in secrets.find_secrets(docs, judge).collect()}
        assert got >= set(enumerate(cases.values()))
        masked = [r.text for r in secrets.mask_secrets(docs, judge).orderBy("doc_id").collect()]
        assert not [t for t, value in zip(masked[:-1], cases.values()) if value in t]
        assert masked[-1] == "password=[SECRET] concatenates a cat"
    plain = documents(spark, ["The password: required by all", "token = None", "token = get_token(x)", "a secret of the house", "Author: Smith"])
    assert secrets.find_secrets(plain, None).collect() == []


def test_ordinary_words_and_code_stay(spark, forest):
    texts = ["token = line\nfor line in lines", "auth=request.user", "password=the cat and the dog", "secret = value of the line"]
    docs = documents(spark, texts + ["the line of a value"] * 3)
    for judge in (None, forest):
        got = [r.text for r in secrets.mask_secrets(docs, judge).orderBy("doc_id").collect()]
        assert got[0].endswith("\nfor line in lines") and got[1] == texts[1]
        assert got[2] == "password=[SECRET] cat and the dog"
    assert [r.id for r in secrets.find_secrets(docs, None).collect()] == [2]


def test_the_report_shows_no_other_secret(spark, forest):
    a, b = (made_up(random.Random(i), "issued")[1] for i in (11, 12))
    found = secrets.find_secrets(documents(spark, [f"keys {a} {b}, end"]), forest).collect()
    assert {(r.value, r.before, r.after) for r in found} == {(a, "keys ", " "), (b, " ", ", end")}


def test_the_forest_decides_unclear_cases(spark):
    """Labelled by hand: bare hexadecimal keys are secrets in one review and digests in the other."""
    rng = random.Random(13)
    runs = ["".join(rng.choice("0123456789abcdef") for _ in range(39)) + "7" for _ in range(60)]
    docs = documents(spark, [f"see {r} there" for r in runs])
    words = secrets.ordinary_words(docs)
    found = secrets.candidates(docs).select("value", "before", "after")
    mails = spark.createDataFrame([(f"a{i}.{i}@mail.example.com", "to ", " now") for i in range(60)], found.schema)
    for secret in (1.0, 0.0):
        review = found.selectExpr("*", f"double({secret}) label").union(mails.selectExpr("*", f"double({1 - secret}) label"))
        assert secrets.find_secrets(docs, secrets.train(review, words)).count() == (60 if secret else 0)
    assert secrets.find_secrets(docs, None).count() == 0


def test_a_text_of_many_secrets(spark, forest):
    rng = random.Random(14)
    keys = [made_up(rng, "issued")[1] for _ in range(3000)]
    docs = documents(spark, [" and ".join(keys)])
    assert secrets.mask_secrets(docs, forest).first().text == " and ".join([secrets.MASK] * 3000)
