import base64
import json
import os
from pathlib import Path

from capsight.llm import decontamination, language_id, personal_data, quality, secret_scan
from capsight.llm.tokens import encoder


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_token_ids_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(vocabulary("byte_bpe_50k.tiktoken"))
    for text in ("", "a  b\n\n c\t\td ", "it's I'LL", "\x1c x\x1fy", " 　 z \x85q", "é½²Ⅷ नमस्ते 🤯", "x" * 999):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_benchmark_items_are_found_with_other_values(corpus, spark):
    # A made-up benchmark question and documents that hold it.
    item = "A train leaves the old station with Alice at 40 km per hour and Alice rides for 3 hours in all"
    other = item.replace("Alice", "Robert").replace("40", "75").replace("3 hours", "8 hours")
    mixed = item.replace("with Alice", "with Robert")
    rows = [(1, f"Before that. {item} and more"), (2, f"x y {other}"), (3, "A train leaves late"), (4, None),
            (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13"), (7, f"q {mixed}")]
    items = spark.createDataFrame([(9, item), (10, None), (11, "two words")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.reworded) for r in decontamination.contaminated(corpus(rows), items).collect()}
    assert got.pop(1) == (9, False) and got.pop(2) == (9, True)
    assert not set(got) - {7}
    assert decontamination.contaminated(corpus([]), items).count() == 0


def test_languages_of_held_out_texts(spark):
    import random
    random.seed(1)
    parts = {"aa": ["the", "ing", "tion", "wh"], "bb": ["eaux", "ment", "que", "oi"]}

    def text(k, n):
        return " ".join("".join(random.choices(parts[k], k=2)) for _ in range(n))

    rows = [(i, text(k := ("aa", "bb")[i % 2], 30), k) for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None, "aa"), (101, "12 +- 3", None), (102, text("aa", 5000), None)],
                                 "doc_id long, text string, lang string")
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    languages, model = language_id.learn(docs.where(~language_id.held_out()), ranks)
    got = {r.doc_id: r for r in language_id.identify(docs, ranks, languages, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[102].lang_pred == "aa"
    empty = language_id.learn(docs.limit(0), ranks)
    assert {r.lang_pred for r in language_id.identify(docs, ranks, *empty).collect()} == {"und"}


def test_quality_learns_from_labels(spark, corpus):
    rows = [(i, "plain words in a line. " * 5 if i % 2 else "x%%% y### " * 9) for i in range(60)] + [(99, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality.fit(corpus(rows), labels)
    got = {r.doc_id: r for r in quality.score(corpus(rows), model).collect()}
    assert all(got[i].predicted == i % 2 for i in range(60)) and 0 <= got[99].score <= 1
    assert quality.fit(corpus([]), labels) is None


def test_personal_data_patterns():
    # All identifiers here are made up for the test.
    text = "é a.b@c.de, x@y, 1.2.3.4 1.2.3.400, 4111 1111 1111 1111 and +49 (30) 123-4567 +1 23"
    got = {(k, text[a:b]) for k, a, b in personal_data.base_spans(text)}
    assert got == {("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                   ("phone", "+49 (30) 123-4567")}
    assert personal_data.base_spans("a" * 200_000 + "@" + "1" * 3000 + " " + "9" * 200_000) == []


def test_words_that_disclose_an_identifier(corpus):
    # A made-up holder of a made-up address.
    told = ["write to Quorvax at q@x.org today please", "the mail q@x.org belongs to Quorvax surely",
            "ask Quorvax or q@x.org about this matter"]
    rows = list(enumerate([*told, "Quorvax was seen", "ask about this today", None] + [f"the text {i}" for i in range(30)]))
    got = {r.doc_id: r for r in personal_data.find_personal_data(corpus(rows)).collect()}
    assert len(got) == len(rows) and got[3].spans == "term:0:7" and got[3].n_email == 0
    assert got[4].spans == got[5].spans == ""
    assert personal_data.sanitised(told[0], got[0].spans) == "write to [term] at [email] today please"
    assert personal_data.find_personal_data(corpus([])).count() == 0


def test_names_in_contact_blocks_and_signatures_disclose(corpus):
    # Made-up people with made-up addresses and numbers.
    block = "Quorvax q@x.org +49 30 1234567"
    signature = "regards from Zelmira at z@y.org today"
    rows = [*((i, f"{block} {'abc'[i]}{'x' * 9} note") for i in range(3)),
            *((i, f"{'word ' * 9}{i} {'text ' * 9}{signature}") for i in range(3, 7)),
            (7, "Quorvax and Zelmira came"), *((i, f"the text {i}") for i in range(8, 60)), *((i, "today") for i in (60, 61))]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(corpus(rows)).collect()}
    assert got[7] == "term:0:7,term:12:19" and got[8] == ""


def test_secrets_need_structure():
    # All credentials here are made up for the test.
    key = bytes([0x30, 34, 0x02, 1, 0, 0x04, 29]) + bytes(range(29))
    jwt = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=") + ".e30.abc"
    text = f"PassWord = 'hunter22' token: ab AKIA{'Q' * 16} {'0f' * 12} {base64.b64encode(key).decode()} {jwt}"
    assert [s[0] for s in secret_scan.base_spans(text)] == ["assign", "access", "hex"]
    assert {s[0] for s in secret_scan.confirmed_spans(text)} == {"der_key", "signed_token"}
    assert secret_scan.confirmed_spans("A" * 100_000 + " " + "eyJ" * 9 + ".a.b") == []
    assert secret_scan.key_kind(key[:-1]) is None


def test_keys_end_where_their_lengths_say():
    # All keys here are made up for the test.
    def der(n):
        return bytes([0x30, n + 5, 0x02, 1, 0, 0x04, n]) + bytes(range(n))

    def fields(*parts):
        return b"".join(len(p).to_bytes(4, "big") + p for p in parts)

    ssh = fields(b"ssh-ed25519", bytes(range(33)))
    file = b"openssh-key-v1\0" + fields(b"none", b"none", b"") + b"\0\0\0\1" + fields(ssh, bytes(range(40)))
    for kind, data in (("der_key", der(29)), ("der_key", der(30)), ("der_key", der(91)), ("ssh_key", ssh), ("ssh_key", file)):
        for width in (64, 1000):
            one = base64.b64encode(data).decode()
            key = "\n".join(one[i:i + width] for i in range(0, len(one), width))
            for after in ("", "\nPASSWORD=hunter22", "\nThen it ends", "\r\nword\nword", " x"):
                assert secret_scan.confirmed_spans(f"a {key}{after}") == [(kind, 2, 2 + len(key))], (kind, width, after)
            assert [s[0] for s in secret_scan.confirmed_spans(f"{key}\n{key}")] == [kind] * 2
    upper = der(29).hex().upper()
    assert secret_scan.confirmed_spans(f"x {upper}") == [("der_key", 2, 2 + len(upper))]


def test_secret_rows(corpus):
    got = {r.doc_id: r for r in secret_scan.find_secrets(corpus([(1, None), (None, "secret=abcdef")])).collect()}
    assert got[1].spans == "" and got[None].spans == "assign:0:13" and got[None].n_assign == 1
