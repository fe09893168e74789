"""Single-file text output for reports whose size grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from titlemart.storage.files import join_path, list_names, resolve_hadoop_path
from titlemart.storage.scratch import new_scratch_folder


def write_ordered_text(
    text_df: DataFrame,
    path: str,
    header: str = "",
    footer: str = "\n",
    separator: str = "\n",
) -> None:
    """Write one UTF-8 file: ``header``, the pre-sorted rows joined by ``separator``, ``footer``.

    The executors write numbered part files, which are then streamed into the output file in order.
    """
    spark = text_df.sparkSession
    folder = new_scratch_folder(spark, "text-parts")
    text_df.write.text(folder, compression="none", lineSep=separator)
    part_names = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    part_names.sort(key=lambda name: int(name.split("-")[1]))
    part_files = [
        resolve_hadoop_path(spark, join_path(folder, name)) for name in part_names
    ]
    part_sizes = [fs.getFileStatus(part_path).getLen() for fs, part_path in part_files]
    remaining_bytes = max(sum(part_sizes) - len(separator.encode()), 0)

    copy_bytes = getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
    target_fs, target_path = resolve_hadoop_path(spark, path)
    output = target_fs.create(target_path, True)
    try:
        output.write(header.encode())
        for (fs, part_path), size in zip(part_files, part_sizes, strict=True):
            source = fs.open(part_path)
            try:
                remaining_bytes -= copy_bytes(
                    source, output, 0, min(size, remaining_bytes)
                )
            finally:
                source.close()
        output.write(footer.encode())
    finally:
        output.close()
