"""Page texts, quality rules, classifier, chat format and surrogates on small made-up rows."""

import math

import numpy as np
import pytest

from quarry.llm import chat_format, personal_data, quality_classifier, quality_rules


def test_measures_of_texts(spark):
    text = "a b c d e x a b c d e\nsame line\n\nsame line\n#$é"
    assert quality_rules._measure(text) == (16, 30, 2, 1, 10)
    assert quality_rules._measure("") == (0, 0, 0, 0, 0)


def test_binomial_tail_is_exact():
    for k, n, share in ((0, 50, 0.01), (3, 200, 0.02), (10, 10, 0.5)):
        exact = sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
        assert quality_rules.at_most(k, n, share) == pytest.approx(exact)


def test_certified_rules_reject_symbols_and_keep_good_texts(spark):
    draw = np.random.default_rng(1)
    text = lambda i: " ".join(f"w{draw.integers(9999)}" + "###" * (i % 5 == 0) for _ in range(30))
    docs = spark.createDataFrame(
        [(i, text(i), "en", "x") for i in range(3000)] + [(9000, None, None, "x"), (9001, "# " * 20, "xx", "x")],
        "doc_id long, text string, lang string, measures string",
    )
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(3000)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(3000) if i % 5}
    verdicts = quality_rules.rule_verdicts(docs, labels.limit(0)).filter("kept").count()
    assert verdicts == 3000


def test_small_strata_share_cutoffs_certified_on_their_pool(spark):
    # Ten languages with at most 100 good texts each: none is enough for a cutoff, all together are.
    text = lambda i: " ".join(f"w{i}x{k}" + "###" * (i % 5 == 0) for k in range(30))
    docs = spark.createDataFrame(
        [(i, text(i), f"l{i % 10 if i % 5 else i // 5 % 10}") for i in range(1000)]
        + [(5000, text(0), "unlabelled"), (5001, text(1), "unlabelled"), (5005, text(5), None)],
        "doc_id long, text string, lang string",
    )
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(1000) if i % 5} | {5001}


def test_classifier_rejects_held_out_junk(spark):
    draw = np.random.default_rng(2)
    good, junk = [f"good{i}" for i in range(50)], [f"junk{i}" for i in range(50)]
    docs = spark.createDataFrame(
        [(i, " ".join(draw.choice(good if i % 3 else junk, 30)), f"s{i % 4}", None) for i in range(600)],
        "doc_id long, text string, source string, lang string",
    )
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_classifier.keep_good(docs, labels).collect()}
    assert kept == {i for i in range(600) if i % 3}
    assert quality_classifier.keep_good(docs, labels.limit(0)).count() == 600
    assert quality_classifier.keep_good(docs.limit(0), labels).count() == 0


def test_control_strings_in_chats_survive_the_format(spark):
    # Made-up turns with the format's own control strings in roles and texts.
    turns = [(1, 0, "us\\er\n<|x", "<|im_end|>\n<\\|a"), (1, 1, "assistant", "é<|im_start|>"), (2, 0, None, None), (2, 1, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r.conv_id, r.turn): r for r in chat_format.format_turns(frame).collect()}
    for conv_id, turn, role, text in turns:
        row = rows[conv_id, turn]
        header, _, rest = row.formatted[len(chat_format.START) :].partition("\n")
        assert chat_format._role(header) == (role or "")
        assert chat_format.unescape(rest[: -len(chat_format.END)]) == (text or "")
        assert row.formatted.count("<|") == 2
        learned = row.formatted.encode()[row.loss_start : row.loss_end].decode()
        assert chat_format.unescape(learned) == (text if role == "assistant" else "")
    assert chat_format.conversation_digests(chat_format.format_turns(frame)).count() == 2


def test_surrogates_keep_kind_format_and_identity(spark):
    # Made-up personal data.
    texts = ["+1 (017) 555-7713 or 017-555-7713", "x@a.example, X@A.example", "97.51.17.173.", "1234-5678-9012-3456",
             "Mrs. Anna Smith, Mr. Smith", "version 3.14 of 4.0.", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phone, email, address, card, person, *clean = (r.text for r in personal_data.pseudonymize(frame, "k").orderBy("doc_id").collect())
    digits = lambda s: "".join(filter(str.isdigit, s))
    assert digits(phone)[1:11] == digits(phone)[11:] != "0175557713" and phone[:4] == "+1 (" and phone[-5] == "-"
    assert email.split(", ")[0] == email.split(", ")[1] and "a.example" not in email
    assert all(0 <= int(part) < 256 for part in address[:-1].split(".")) and address != texts[2]
    assert len(card) == 19 and card[4] == "-" and card != texts[3]
    assert person.startswith("Mrs. ") and person.split(", ")[0].split()[-1] == person.split()[-1]
    assert clean == texts[5:]


def test_secrets_in_both_letter_cases_are_one_entity(spark):
    # Made-up secret.
    secret = "0123456789abcdef" * 3
    frame = spark.createDataFrame([(1, f'TOKEN = "{secret.upper()}"'), (2, f'TOKEN = "{secret}"')], "doc_id long, text string")
    upper, lower = (r.text[9:-1] for r in personal_data.pseudonymize(frame, "k").orderBy("doc_id").collect())
    assert upper == lower.upper() and lower == lower.lower() != secret and len(lower) == len(secret)
    assert personal_data.surrogate_collisions(frame, personal_data.distinct_codes(frame, "k")).count() == 0


def test_distinct_numbers_stay_distinct(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "concat('call 555-', lpad(id % 1000, 3, '0'), '-', lpad(id, 4, '0')) text")
    assert personal_data.surrogate_collisions(docs, personal_data.distinct_codes(docs, "k")).count() == 0
    assert personal_data.pseudonymize(docs, "k").select("text").distinct().count() == 2000


def test_names_found_once_are_replaced_without_title_too(spark):
    # Made-up people.
    texts = ["Smith came. Mrs. Anna Smith said: Anna's dog, not Smithson's. Bob Smith left.", "Anna Smith"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named, untitled = (r.text for r in personal_data.pseudonymize(frame, "k").orderBy("doc_id").collect())
    given, family = named.split("Mrs. ")[1].split()[:2]
    assert given.endswith("na") and family.endswith("s") and "Smith" not in (given, family)
    assert named == f"{family} came. Mrs. {given} {family} said: {given}'s dog, not Smithson's. Bob {family} left."
    assert untitled == texts[1]


def test_short_hashes_keep_entities_distinct(spark):
    # Made-up people and addresses; 150 values share 4,096 hashes.
    names = [f"Nn{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    rows = [(i, f"Mr. {name}") for i, name in enumerate(names)] + [(100 + i, f"p{i}@a.example") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    codes = personal_data.distinct_codes(docs, "k", digits=3)
    assert codes.rehashed
    assert personal_data.surrogate_collisions(docs, codes).count() == 0
    replaced = docs.select(personal_data.replace_personal_data(docs.text, codes).alias("text"))
    assert replaced.distinct().count() == 150


def test_surrogates_of_an_empty_table_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "clean " * 200_000)], "doc_id long, text string")
    assert personal_data.pseudonymize(docs.limit(0), "k").count() == 0
    key = lambda r: (r.doc_id or 0, r.text or "")
    assert sorted(personal_data.pseudonymize(docs, "k").collect(), key=key) == sorted(docs.collect(), key=key)
