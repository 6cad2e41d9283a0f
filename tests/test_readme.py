"""Tests that the README stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd

from holdfast.cli import build_parser
from holdfast.settings import Settings

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_examples_run(spark, small_tables, tmp_path, capsys):
    pd.read_parquet(small_tables / "source_subscribers.parquet").to_csv(
        tmp_path / "export.csv", index=False
    )
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(
            re.sub(r'"(export.csv|lake)"', rf'"{tmp_path}/\1"', example),
            {"spark": spark},
        )
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("taux_churn_pct", "cramers_v", "auc_roc")
    )


def test_every_cli_command_is_documented():
    commands = re.findall(
        r"^ {4}(\w+)", build_parser(Settings()).format_help(), re.MULTILINE
    )
    assert commands and [name for name in commands if f"`{name}" not in README] == []
