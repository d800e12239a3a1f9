import re
from pathlib import Path

from moodmill.storage.model_store import ModelStore


def test_readme_python_example_runs(spark, handmade_dir, tmp_path, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example, {"spark": spark, "data_dir": handmade_dir, "store_dir": str(tmp_path)}
    )
    assert "accuracy" in capsys.readouterr().out
    assert ModelStore(spark, str(tmp_path)).versions().count() == 3
