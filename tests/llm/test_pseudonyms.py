import datetime
import re

from pyspark.sql import functions as F

from climalake.llm.pseudonyms import permuted_number, permuted_text, pseudonymise

# Personal data below is made up for the tests.
VALUES = ["ann.lee7@mail.example.com", "+1 (988) 555-2485", "4111111111111111", "4111-1111-1111-1111",
          "10.20.30.255", "2024-02-29"]
INVALID = ["4111111111111112", "10.20.30.256", "2023-02-29", "1.2.3", "12345"]


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def renamed(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(docs, key).collect()}


def test_values_keep_their_format_and_stay_linked(spark):
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[0-9]", "9", t))
    got = renamed(spark, ["x {0}, {0} y".format(v) for v in VALUES])
    for i, value in enumerate(VALUES):
        text, count = got[i]
        one, other = text[2:-2].split(", ")
        assert count == 2 and one == other != value
        if value != "10.20.30.255":
            assert shape(one) == shape(value)
    new = [got[i][0][2:-2].split(", ")[0] for i in range(len(VALUES))]
    assert luhn(new[2]) and new[3].replace("-", "") == new[2]
    assert all(int(p) < 256 for p in new[4].split(".")) and datetime.date.fromisoformat(new[5])
    assert new[0].endswith("@mail.example.com")
    assert renamed(spark, VALUES[:1], "another")[0][0] != new[0]


def test_neighbours_get_the_pseudonyms_they_have_alone(spark):
    values = [*VALUES, "190.137.223.204", "+49 30 1234567", "+33 1 23 45 67 89", "+44 20 7946 0958",
              "7.b@example.org"]
    single = renamed(spark, values)
    alone = {v: single[i][0] for i, v in enumerate(values)}
    pairs = [(a, b) for a in values for b in values]
    got = renamed(spark, [a + " " + b for a, b in pairs])
    assert {p: got[i] for i, p in enumerate(pairs)} == {(a, b): (alone[a] + " " + alone[b], 2) for a, b in pairs}


def test_a_number_behind_a_phone_is_not_part_of_it(spark):
    phones = ["+1 (826) 555-4081", "+18265554081", "+33 1 23 45 67 89", "+49 30 1234567", "+49 (30) 1234-5678",
              "+49 30 12 34 56", "+44 (0)20 7946 0958"]
    got = renamed(spark, phones + [p + " 42" for p in phones if p != "+49 30 12 34 56"])
    alone = [got[i][0] for i in range(len(phones)) if phones[i] != "+49 30 12 34 56"]
    assert [got[len(phones) + i] for i in range(len(alone))] == [(a + " 42", 1) for a in alone]
    assert all(got[i][1] == 1 and got[i][0] != p for i, p in enumerate(phones))


def test_cards_are_found_among_other_numbers(spark):
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "9807915762804495"]
    around = ["{0} 123", "{0} 12/27", "{0} 12-27", "{0}-123", "{0} 1227", "12 {0}", "1234 {0}", "12/27 {0} 123",
              "7 {0} 2024-02-29x", "+49 30 1234 5678 {0}", "{0} {0}"]
    got = renamed(spark, cards + [a.format(c) for c in cards for a in around])
    for i, card in enumerate(cards):
        assert got[i][0] != card and luhn(got[i][0])
        for j, form in enumerate(around):
            text, count = got[len(cards) + i * len(around) + j]
            assert text.endswith(form.format(got[i][0])[-len(card):]) if "+49" in form else \
                text == form.format(got[i][0]), (card, form)
            assert count == (2 if "+49" in form or form == "{0} {0}" else 1)


def test_rows_of_numbers_stay(spark):
    text = "2019 2020 2021 2022 2023 2024 and 10 20 30 40 50 60 70 81"
    assert renamed(spark, [text])[0] == (text, 0)


def test_invalid_values_and_odd_rows_stay(spark, odd_docs, no_docs):
    got = renamed(spark, INVALID)
    assert [got[i] for i in range(len(INVALID))] == [(v, 0) for v in INVALID]
    kept = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(odd_docs, "k").collect()}
    assert kept == {r.doc_id: (r.text, 0) for r in odd_docs.collect()}
    assert pseudonymise(no_docs, "k").count() == 0


def test_permutations_have_no_collisions(spark):
    numbers = spark.range(5000)
    assert numbers.select(permuted_number(F.col("id"), F.lit("k"), 50, 100).alias("x")).where(
        "x between 0 and 4999").distinct().count() == 5000
    codes = numbers.where("id < 1000").select(F.lpad(F.col("id").cast("string"), 3, "0").alias("c"))
    assert codes.select(permuted_text(F.col("c"), F.lit("k"))).distinct().count() == 1000


def test_layouts_of_one_value_get_one_pseudonym(spark):
    forms = [["+1 (826) 555-4081", "+18265554081", "+1 826.555.4081", "+1-826-555-4081"],
             ["+44 (0)20 7946 0958", "+442079460958", "+44 20 7946 0958"], ["+49 (30) 1234-5678", "+493012345678"],
             ["Ann.Lee7@example.com", "ann.lee7@example.com", "ANN.LEE7@example.com"],
             ["4111 1111 1111 1111", "4111111111111111"], ["2024-02-29", "29.02.2024"]]
    flat = [v for values in forms for v in values]
    renamed_to = {v: renamed_text[0] for v, renamed_text in zip(flat, map(renamed(spark, flat).get, range(len(flat))))}
    for values in forms:
        new = [renamed_to[v] for v in values]
        if "2024" in values[0]:
            new = [new[0], "-".join(reversed(new[1].split(".")))]
        assert len({re.sub(r"\(0\)|[^a-z0-9@]", "", v.lower()) for v in new}) == 1, new
        assert all(renamed_to[v] != v for v in values)
        shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", t)))
        assert [shape(renamed_to[v]) for v in values] == [shape(v) for v in values]
    assert renamed_to["+44 (0)20 7946 0958"].startswith("+44 (0)")


def test_long_texts_are_searched_whole(spark):
    values = VALUES[:4] + ["+33 1 23 45 67 89"]
    alone = [renamed(spark, values)[i][0] for i in range(len(values))]
    text = lambda vs: " ".join("see {0} or\n{1}, then {2} and so on".format(vs[i % 5], vs[i * 3 % 5], vs[i * 7 % 5])
                               for i in range(2000))
    assert renamed(spark, [text(values)])[0] == (text(alone), 6000)


def test_plans_do_not_show_the_key(spark, capsys):
    docs = spark.createDataFrame([(1, VALUES[0])], "doc_id long, text string")
    got = pseudonymise(docs, "a-made-up-key")
    got.collect()
    got.explain("extended")
    got.explain("codegen")
    assert "a-made-up-key" not in capsys.readouterr().out
