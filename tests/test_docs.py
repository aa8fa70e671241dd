import re
from pathlib import Path


def test_custom_rule_examples_run_unmodified(spark, tmp_path):
    guide = (Path(__file__).parents[1] / "docs" / "own_rules.md").read_text(
        encoding="utf-8"
    )
    examples = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    assert examples
    exec("".join(examples), {"spark": spark, "folder": str(tmp_path)})
