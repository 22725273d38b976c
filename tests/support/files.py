"""Helpers for text file I/O and commit fault injection."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from gaugeline.sources import files


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_sample_delivery(delivery_dir: Path) -> str:
    """Write a synthetic delivery for two stations in the ``East`` region."""
    temperature_lines = ["A;2000-07-01;06:00:00;12", "A;2000-07-01;12:00:00;26"]
    temperature_lines += ["B;2001-07-01;12:00:00;31", "B;2001-01-01;06:00:00;-3.1"]
    precipitation_lines = [
        "A;2000-07-01;06:00:00;60",
        "A;2000-07-01;;40",
        "B;2000-07-02;06:00:00;0.5",
        "B;2000-08-01;06:00:00;4",
    ]
    write_lines(delivery_dir / "temperature" / "readings.csv", temperature_lines)
    write_lines(delivery_dir / "precipitation" / "readings.csv", precipitation_lines)
    write_lines(
        delivery_dir / "stations" / "register.csv",
        ["A;Norrby;10;58.4;15.6", "B;Söderby;20;56.0;13.0"],
    )
    write_lines(
        delivery_dir / "regions" / "region=East" / "list.csv", ["A;Norrby", "B;Söderby"]
    )
    return str(delivery_dir)


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, in order."""
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


@contextmanager
def stopped_at_commit(
    table_path: str, version: int, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or ``after``) a table version is committed, and assert that the job raises it."""
    original_publish = files.publish_text

    def publish_with_failure(spark, path, text):
        is_target_commit = (
            path.startswith(f"{table_path}/") and int(Path(path).stem) == version
        )
        if after or not is_target_commit:
            original_publish(spark, path, text)
        if is_target_commit:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "publish_text", publish_with_failure)
        yield
