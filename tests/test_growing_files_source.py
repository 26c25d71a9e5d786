"""The growing-files stream source: whole lines once, resume after a stop."""

import os

from kestrel.session import job_folder, local_path
from kestrel.sources.growing_files import register_growing_files


def _append(path, data):
    with open(path, "ab") as fh:
        fh.write(data)


def test_tail_resumes_from_offsets(spark):
    register_growing_files(spark)
    work = job_folder(spark, "test-growing")
    spool = local_path(f"{work}/spool")
    os.makedirs(spool)
    _append(os.path.join(spool, "0.txt"), "a\n省\n".encode())
    _append(os.path.join(spool, "1.txt"), b"b\npar")

    def run(split_bytes="1000000"):
        stream = (spark.readStream.format("growing_files").option("path", spool)
                  .option("pattern", "*.txt").option("splitBytes", split_bytes).load())
        (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start().awaitTermination())
        return sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())

    assert run() == [("0.txt", 0, "a"), ("0.txt", 2, "省"), ("1.txt", 0, "b")]
    _append(os.path.join(spool, "0.txt"), b"c\r\n" + b"long line\n" * 5)
    _append(os.path.join(spool, "1.txt"), b"t\n")
    got = run(split_bytes="7")
    assert got[:5] == [("0.txt", 0, "a"), ("0.txt", 2, "省"), ("0.txt", 6, "c"),
                       ("0.txt", 9, "long line"), ("0.txt", 19, "long line")]
    assert ("1.txt", 2, "part") in got and len(got) == 10


def test_text_line_sources(spark):
    from kestrel.sources.lines import read_lines, read_lines_stream
    from kestrel.sources.sequence import number_sequence

    work = job_folder(spark, "test-lines")
    folder = local_path(f"{work}/in")
    os.makedirs(folder)
    _append(os.path.join(folder, "a.txt"), b"x y\n\nz\n")
    assert sorted(r.line for r in read_lines(spark, folder).collect()) == ["", "x y", "z"]
    stream = read_lines_stream(spark, folder, max_files_per_trigger=1)
    (stream.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
     .trigger(availableNow=True).start().awaitTermination())
    assert spark.read.parquet(f"{work}/out").count() == 3
    assert [r.n for r in number_sequence(spark, 1, 10, 3).filter("n % 2 = 0").collect()] == [2, 4, 6, 8, 10]
