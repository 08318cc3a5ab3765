"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from starmart.operators.versions import is_versioned
from starmart.plans.model import STAR_TABLES

DATA_DICTIONARY_PATH = Path(__file__).parents[1] / "docs" / "data-dictionary.md"


@pytest.mark.parametrize("spec", STAR_TABLES, ids=lambda spec: spec.name)
def test_data_dictionary_columns_match_table_schema(spec):
    sections = dict(
        section.split("\n", 1)
        for section in DATA_DICTIONARY_PATH.read_text(encoding="utf-8").split("\n## ")
    )
    text = sections[spec.name] + (sections["Versions"] if is_versioned(spec) else "")
    first_cells = " ".join(re.findall(r"^\|([^|]*)", text, re.MULTILINE))
    assert sorted(re.findall(r"`(\w+)`", first_cells)) == sorted(spec.columns)
