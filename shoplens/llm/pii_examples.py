"""A small labelled table of personal data for training.

All numbers and addresses are made up: each ``9`` of a form is replaced by a
digit and each ``x`` by a letter, following a simple rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMS = {
    "phone": ["(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "0999 9999999", "0999/9999999",
              "+99 999 9999999", "+9 (999) 999-9999", "0099 99 9999 9999", "(0999) 999999"],
    "card": ["9999-9999-9999-9999", "9999 9999 9999 9999", "9999999999999999", "9999.9999.9999.9999", "9999 999999 99999"],
    "email": ["xxx@xxxx.xxx", "xx.xxxx@xxx.xx", "xxxx99@xxxx.xxx", "xxx@xxxxx", "xxx_xx@xxx.xxx"],
    "ip": ["99.99.99.99", "999.99.9.99", "99.9.9.999", "999.999.9.9:9999"],
    "": ["9999", "99", "9", "99.99", "9,999", "99/99/9999", "9999-99-99", "99:99", "x99", "9.9.9", "99%", "$99.99",
         "9999999", "xx9999xx999xx", "99999", "999 999", "9 99 999", "#999", "@xxxx", "9x", "999-99", "99 99 99"],
}
_AROUND = ["{}", "of {} and", "call {}.", "the {}, then", "9 {}", "see {} x"]


def labelled_examples(spark: SparkSession, copies: int = 2) -> DataFrame:
    """Texts in which personal data stands between marks, see ``pii.learn_field``."""
    rows, turn = [], 0
    for _ in range(copies):
        for kind, forms in FORMS.items():
            for form in forms:
                for around in _AROUND:
                    text = around.format(f"<{kind}>{form}</{kind}>" if kind else form)
                    filled = []
                    for char in text:
                        turn = (turn * 7 + 3) % 101
                        filled.append(str(1 + turn % 9) if char == "9" else char)
                    rows.append(("".join(filled),))
    return spark.createDataFrame(rows, "text string")
