"""All personal data here is made up for the tests."""

import datetime as dt
import re

from pyspark.sql import functions as F

from marketlens.llm.pseudonyms import FORMATS, check_sum, permuted_digits, pseudonym, pseudonymize


def test_digits_are_permuted(spark):
    for n in (2, 3, 4):
        numbers = spark.range(10 ** n).select(F.lpad(F.col("id").cast("string"), n, "0").alias("d"))
        found = [r[0] for r in numbers.select(permuted_digits(F.col("d"), "k")).collect()]
        assert len(set(found)) == 10 ** n and all(re.fullmatch(rf"\d{{{n}}}", x) for x in found)
        assert sum(int(x) == k for k, x in enumerate(found)) < 10


def test_dates_and_addresses_are_permuted(spark):
    dates = spark.range(0, 72_900, 9).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    found = [r[0] for r in dates.where("v >= '1900'").select(pseudonym(F.col("v"), "k")).collect()]
    assert len(set(found)) == len(found) == 8100
    addresses = spark.range(3000).select(F.concat(F.lit("10.0."), (F.col("id") / 256).cast("int").cast("string"), F.lit("."), (F.col("id") % 256).cast("string")).alias("v"))
    found = {r[0] for r in addresses.select(pseudonym(F.col("v"), "k")).collect()}
    assert len(found) == 3000 and all(re.fullmatch(FORMATS["address"], x) for x in found)


def test_local_formats_are_permuted(spark):
    days = spark.range(0, 72_900, 5).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    slashed = days.select(F.date_format("d", "dd/MM/yyyy").alias("v")).union(
        days.where("day(d) > 12").select(F.date_format("d", "MM/dd/yyyy").alias("v")))
    found = [r[0] for r in slashed.select(pseudonym(F.col("v"), "k")).collect()]
    assert len(set(found)) == len(found) == slashed.count()
    for value in found:
        a, b, year = map(int, value.split("/"))
        dt.date(year, a if b > 12 else b, b if b > 12 else a)
    numbers = spark.range(0, 898 * 99, 7).select(F.format_string(
        "%03d-%02d-%04d", F.floor(F.col("id") / 99) + 1 + (F.floor(F.col("id") / 99) >= 665).cast("int"), F.col("id") % 99 + 1,
        F.col("id") % 9999 + 1).alias("v"))
    found = {r[0] for r in numbers.select(pseudonym(F.col("v"), "k")).collect()}
    assert len(found) == numbers.count() and all(re.fullmatch(FORMATS["social_security"], x) for x in found)


def test_local_formats_in_text(documents):
    values = ["(555) 123-4567", "020 7946 0958", "123-45-6789", "31/12/1980", "12/31/1980", "31.12.1980", "1980-12-31",
              "3782 822463 10005", "555-123-4567"]
    stay = "Not 666-12-3456, 31/02/1980, 12/2024, 1.2.3, 10/11/12, 100-200 or 0.1234."
    row = pseudonymize(documents([(1, f"{'; '.join(values)}. {stay}")]), "k", found_col="n").first()
    new = row["text"].removesuffix(f". {stay}").split("; ")
    assert row["text"].endswith(stay) and len(new) == len(values)
    for old, value in zip(values, new, strict=True):
        assert value != old and re.sub(r"\d", "0", value) == re.sub(r"\d", "0", old)
    day, month, year = new[3].split("/")
    assert new[5] == f"{day}.{month}.{year}" and new[6] == f"{year}-{month}-{day}"  # one day, however it is written
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[8])
    assert documents([(1, new[7].replace(" ", ""))]).select(check_sum(F.col("text"))).first()[0] == 0


def test_neighbouring_numbers_are_replaced_one_by_one(documents):
    text = "7536784127813050 48451681144 and f3ef4d6b275512345678 in 2024 for 12345678"
    found = pseudonymize(documents([(1, text)]), "k", found_col="found").first()
    assert found["found"] == 3 and re.fullmatch(r"\d{16} \d{11} and f3ef4d6b\d{12} in 2024 for 12345678", found["text"])


def test_values_keep_format_and_stay_linked(documents, odd, nothing):
    text = ("Call +1 (017) 555-7713, pay 4539 1488 0343 6467 or 1234567890123456, mail Ann.Lee@mail.example.com, "
            "from 10.1.2.3 on 2024-02-29, not 2023-02-30. Version 1.2 has 300 pages.")
    rows = pseudonymize(documents([(1, text), (2, f"Again 10.1.2.3 and ann.lee@mail.example.com; {text}"), (3, "clean 12")]),
                        "secret", found_col="found").collect()
    one, two, three = (r["text"] for r in sorted(rows, key=lambda r: r["doc_id"]))
    assert three == "clean 12" and two.endswith(one)
    for value in ("017", "4539 1488 0343 6467", "1234567890123456", "Ann", "10.1.2.3", "2024-02-29"):
        assert value not in one
    shape = re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4}, pay (\d{4} \d{4} \d{4} \d{4}) or \d{16}, mail (\S+@example.org), "
                         r"from ([\d.]+) on \d{4}-\d\d-\d\d, not 2023-02-30\. Version 1\.2 has 300 pages\.", one)
    assert shape and two.startswith(f"Again {shape[3]} and {shape[2]};")
    valid = documents([(1, shape[1].replace(" ", ""))]).select(check_sum(F.col("text"))).first()[0]
    assert valid == 0
    assert sorted(map(str, pseudonymize(odd, "k").collect())) == sorted(map(str, odd.collect()))
    assert pseudonymize(nothing, "k").count() == 0
