"""Manifests that track which bronze rows each table has processed.

Incremental loads detect new data by file rather than by row timestamp, so late-arriving files need
no special handling. A manifest lists the files a load has read. It is stored once, named by its
content hash, and a table publishes that name together with its rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from silverpay.session import run_concurrently
from silverpay.sources.bronze import Bronze
from silverpay.storage.store import TableStore


def write_manifests(
    bronze: Bronze, silver: TableStore, sources: Sequence[str]
) -> dict[str, str]:
    """Write a manifest of each source's visible bronze data and return the names by source."""
    jobs = (partial(_write_manifest, bronze, silver, source) for source in sources)
    return dict(zip(sources, run_concurrently(silver.spark, *jobs)))


def read_unprocessed_rows(
    bronze: Bronze, silver: TableStore, source: str, manifests: Mapping[str, str]
) -> DataFrame:
    """Return the source rows not covered by its manifest, reading only the files needed.

    Replaced files are reread in full. Rows excluded by the previous ``visible`` filter are also
    picked up.
    """
    files = bronze.files(source)
    if source not in manifests:
        return bronze.read(source, files)
    manifest = silver.root.read_json(_file(manifests[source]))
    seen_paths = {
        path
        for path, fingerprint in files.items()
        if manifest["files"].get(path) == fingerprint
    }
    new_paths = files.keys() - seen_paths
    if manifest["visible"] in ("true", bronze.visible):
        return bronze.read(source, new_paths)
    skipped_df = bronze.read(source, seen_paths).filter(f"NOT ({manifest['visible']})")
    # A union with an empty DataFrame makes Spark repeat shuffles that it would otherwise reuse.
    return bronze.read(source, new_paths).union(skipped_df) if new_paths else skipped_df


def _write_manifest(bronze: Bronze, silver: TableStore, source: str) -> str:
    manifest = {"files": bronze.files(source), "visible": bronze.visible}
    content = json.dumps(manifest, sort_keys=True).encode()
    name = hashlib.sha256(content).hexdigest()[:32]
    try:
        if not silver.root.exists(_file(name)):
            silver.root.create(_file(name), content)
    except OSError:
        # A concurrent load of the same source may have just written the same manifest.
        if not silver.root.exists(_file(name)):
            raise
    return name


def _file(name: str) -> str:
    return f"receipts/{name}.json"
