from hashlib import sha256

from pyspark.sql import functions as F

from graph_overlap.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in manifest.COLUMNS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of nodes, and each node's runs as (before, after)."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for first in range(0, len(nodes), 3):
            run = nodes[first : first + 3]
            for slot in range(len(run)):
                for i in held[first + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(digest(*run))
            below.append([i for inner in held[first : first + 3] for i in inner])
        nodes, held = parents, below
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([h for *_, h in sorted(sources[name])]) for name in names]
    root, tops = climb([subroot for subroot, _ in trees])
    return [
        (doc_id if known else None, h, subroot, root, path + top)
        for name, (subroot, paths), top in zip(names, trees, tops)
        for (known, doc_id, h), path in zip(sorted(sources[name]), paths)
    ]


def found(docs):
    rows = manifest.build_manifest(docs).collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in rows), key=repr)


def test_proofs_equal_those_of_a_plain_tree(odd_docs):
    assert found(odd_docs) == sorted(expected(odd_docs.collect()), key=repr)


def test_trees_of_several_passes_and_many_sources(spark):
    # Sources of one row up to more than two blocks, and more sources than one run holds.
    source = F.when(F.col("id") < 1_600, "hot").otherwise(F.concat(F.lit("é"), F.col("id") % 11))
    docs = spark.range(1_700).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), F.expr("'t' || id").alias("text"))
    assert found(docs) == sorted(expected(docs.collect()), key=repr)


def test_only_an_unchanged_text_proves_the_root(odd_docs):
    changed = lambda doc_id, text: F.when(doc_id == 4, F.concat(text, F.lit("!"))).otherwise(text)
    proved = manifest.build_manifest(odd_docs, changed)
    wrong = proved.where(manifest.fold(F.col("found"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_an_empty_table_has_no_rows(no_docs):
    assert manifest.build_manifest(no_docs).isEmpty()
