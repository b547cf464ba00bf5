"""Archives and vectors: exact round trips and brute-force comparison, on made-up rows."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tendero.llm.components import connected_components
from tendero.llm.cuckoo import CuckooFilter
from tendero.llm.vector_links import link_vectors
from tendero.llm.web_archives import mark_revisits, read_packages, write_packages, zip_members
from tendero.llm.words import draws


def test_archives_round_trip_with_revisits(spark, tmp_path):
    rows = [(i, f"http://x/{i}\n", (b"<p>page %d " % (i % 7)) * (30 if i % 2 else 2)) for i in range(60)]
    rows += [(100, None, b""), (101, None, b"")]
    pages = spark.createDataFrame(rows, "id long, uri string, payload binary")
    marked = mark_revisits(pages, id_col="id", payload_col="payload").select(
        F.concat(F.lit("urn:"), "id").alias("record_id"), F.concat(F.lit("urn:"), "refers_to").alias("refers_to"),
        "uri", F.lit("2025-01-01T00:00:00Z").alias("date"), "digest", "payload")
    got = {r.record_id: r for r in read_packages(write_packages(marked, str(tmp_path / "a"))).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, payload in rows:
        record, known = got[f"urn:{i}"], first.setdefault(payload, i)
        again = len(payload) >= 100 and known != i
        assert (record.record_type, record.refers_to) == (("revisit", f"urn:{known}") if again else ("response", None))
        assert record.payload == (None if again else payload) and record.payload_bytes == len(payload)
        assert record.digest == hashlib.sha256(payload).hexdigest()


def test_zip_members_are_found_by_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.txt", b"first")
        with archive.open("b.txt", "w", force_zip64=True) as wide:
            wide.write(b"second")
        archive.comment = b"note"
    data = out.getvalue()
    members = zip_members(pa.BufferReader(data), len(data))
    assert {k: data[s:s + n] for k, (s, n) in members.items()} == {"a.txt": b"first", "b.txt": b"second"}


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(40, 32))
    vectors = [v + r.normal(size=32) * 0.08 for v in base for _ in range(5)] + [base[0]] * 3 + [base[0] * 4]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [None] + [1.0] * 31), (904, [float("nan")] * 32)]
    got = {x.vec_id: x for x in link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(near))
    for _ in label:
        label = np.where(near, label, len(near)).min(1)
    for i in range(len(near)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_cuckoo_filter_forgets_what_is_removed():
    held, other = draws(1, 20_000), draws(2, 20_000)
    state = CuckooFilter(len(held))
    assert state.add(held) and state.contains(held).all() and state.contains(other).mean() < 0.01
    state.remove(held[:10_000])
    again = CuckooFilter(data=state.to_bytes())
    assert again.contains(held[10_000:]).all() and again.contains(held[:10_000]).mean() < 0.01
