"""All cards, telephone numbers, addresses and names here are made up."""

import re

from pyspark.sql import functions as F

from martforge.llm.pseudonyms import permuted, pseudonymise


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_permutation_is_one_to_one(spark):
    for sizes in ((7, 11), (10, 100)):
        n = sizes[0] * sizes[1]
        new = [r[0] for r in spark.range(n).select(permuted(F.col("id"), sizes, "k", "x")).collect()]
        assert sorted(new) == list(range(n)) and new != list(range(n))


VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "4012888888881881": r"\d{16}",
    "+1 (415) 555-0132": r"\+1 \(\d{3}\) \d{3}-\d{4}", "123-45-6789": r"\d{3}-\d{2}-\d{4}",
    "192.0.2.77": r"\d+\.\d+\.\d+\.\d+", "1987-02-28": r"\d{4}-\d\d-\d\d",
    "jo.doe7@mail.example.com": r"[a-z]{2}\.[a-z]{3}\d@mail\.example\.com",
}
UNCHANGED = ["4111111111111112", "999.1.1.1", "1987-02-30", "000-12-3456", "x4012888888881881",
             "plain text 12 and 3.5", "12345678901234567890", "", None]


def test_values_keep_their_format_and_stay_linked(spark, documents):
    texts = [f"{v}, then {v}!" for v in VALUES] + [" and ".join(VALUES)] + UNCHANGED
    docs = documents([*texts, "x " * 60_000 + "192.0.2.77"])
    out = pseudonymise(docs, "secret")
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    new = {}
    for i, (value, shape) in enumerate(VALUES.items()):
        first, second = re.fullmatch(r"(.*), then (.*)!", got[i]).groups()
        assert first == second != value and re.fullmatch(shape, first), (value, first)
        new[value] = first
    assert luhn(new["4111 1111 1111 1111"]) and luhn(new["4012888888881881"])
    assert all(int(p) < 256 for p in new["192.0.2.77"].split("."))
    assert got[len(VALUES)] == " and ".join(new.values())
    assert [got[len(VALUES) + 1 + i] for i in range(len(UNCHANGED))] == UNCHANGED
    assert got[len(texts)].endswith(" " + new["192.0.2.77"])
    other = {r.doc_id: r.text for r in pseudonymise(docs, "other").collect()}
    assert all(other[i] != got[i] for i in range(len(VALUES)))


#: Values that follow other conventions, by format.
OTHERS = {
    "378282246310005": r"\d{15}", "3782 822463 10005": r"\d{4} \d{6} \d{5}", "4222222222222": r"\d{13}",
    "6304000000000000000": r"\d{19}", "(212) 555-0100": r"\(\d{3}\) \d{3}-\d{4}",
    "212-555-0100": r"\d{3}-\d{3}-\d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "+44 (0)20 7946 0958": r"\+44 \(0\)\d\d \d{4} \d{4}", "020 7946 0958": r"0\d\d \d{4} \d{4}",
    "+33 1 99 00 12 34": r"\+33 \d \d\d \d\d \d\d \d\d", "+358 9 1234567": r"\+358 \d \d{7}",
    "03/12/1985": r"\d\d/\d\d/\d{4}", "12.03.1985": r"\d\d\.\d\d\.\d{4}", "12/25/1985": r"\d\d/\d\d/\d{4}",
    "3-1-1985": r"\d{1,2}-\d{1,2}-\d{4}",
}


def test_values_of_other_conventions(documents):
    same = ["378282246310006", "31/31/1985", "1.5.20", "978 pages 12 34"]
    near = ["4111 1111 1111 1111 123", "4111 1111 1111 1111", "+1 212 555 0100"]
    docs = documents([f"{v}, then ({v})" for v in OTHERS] + same + near)
    got = [r.text for r in pseudonymise(docs, "secret").orderBy("doc_id").collect()]
    new = {}
    for (value, shape), text in zip(OTHERS.items(), got):
        first, second = re.fullmatch(r"(.*), then \((.*)\)", text).groups()
        assert first == second != value and re.fullmatch(shape, first), (value, text)
        new[value] = first
    assert got[len(OTHERS):][:len(same)] == same
    assert all(luhn(v) for v in list(new.values())[:4])
    figures = lambda text: re.sub(r"\D", "", text)
    assert got[-3] == got[-2] + " 123"
    assert figures(got[-1])[1:] == figures(new["(212) 555-0100"]) == figures(new["212-555-0100"])
    assert figures(new["+44 20 7946 0958"])[2:] == figures(new["020 7946 0958"])[1:]


def test_other_conventions_are_one_to_one(spark):
    day = F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int"))
    texts = {"dd/MM/yyyy": F.lit(True), "MM/dd/yyyy": F.dayofmonth(day) > 12}
    for form, chosen in texts.items():
        days = spark.range(146_097).where(chosen).select(F.date_format(day, form).alias("text"))
        assert pseudonymise(days, "k").exceptAll(days).count() == 0
    for start, count in (("(212) 555-", 4), ("+44 20 7946 ", 4), ("37828224631", 4)):
        numbers = spark.range(10 ** count).select(
            F.concat(F.lit(start), F.lpad(F.col("id").cast("string"), count, "0")).alias("text"))
        assert pseudonymise(numbers, "k").distinct().count() == 10 ** count


def test_empty_table(documents):
    assert pseudonymise(documents([]), "k").count() == 0
