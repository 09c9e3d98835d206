"""Tests for category name normalization. All names are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from darlake.functions import text
from darlake.operators.features import derive_features
from darlake.session import create_local_dataframe
from tests.support import column, listing, table


def test_already_normalized_names_skip_case_conversion(spark, monkeypatch):
    monkeypatch.setattr(
        text, "sentence_case", lambda token: F.raise_error(token).cast("string")
    )
    names = ["Zorbec", "Port Zorbec", "El-Quézia", "Étang D'Orvax"]
    rows = [
        listing(seq, ville=name, source="Portal", type_bien="Villa")
        for seq, name in enumerate(names)
    ]
    assert column(derive_features(table(spark, "raw_listings", rows)), "ville") == names


def test_normalize_name_matches_strip_then_title_case(spark):
    names = [None, "", *map("".join, product("AbÉéß '-_1\n\xa0́", repeat=4))]
    names += [
        template.format(chr(code))
        for code in range(0x250)
        for template in ("{}", "{}b", "A{}", "A{}b", "Ab{}Cd")
    ]
    df = create_local_dataframe(
        spark, ({"name": name} for name in names), {"name": "string"}
    )
    name_col = F.col("name")
    assert (
        df.filter(
            ~text.normalize_name(name_col).eqNullSafe(
                text.title_case(text.strip(name_col))
            )
        ).collect()
        == []
    )
