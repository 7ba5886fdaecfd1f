"""Release files of package repositories: the checksums they list and how to pin them.

A file has ``Name: value`` lines and sections of indented lines with hash, size and file name.
What such a line holds depends on the heading above it, so a section is read as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import Fleet

#: Sections and the number of hexadecimal digits of their hashes.
HASH_DIGITS = {"md5sum": 32, "sha1": 40, "sha256": 64, "sha512": 128}
#: Fields that a pin may name, with their letters there.
PIN_FIELDS = {"Archive": "a", "Suite": "a", "Codename": "n", "Version": "v", "Origin": "o", "Label": "l"}


def field(content: Column | str, name: str) -> Column:
    """The value of a field, in any case; the last one if it is repeated, null if it is empty."""
    found = F.regexp_extract_all(content, F.lit(rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$"), F.lit(1))
    return F.nullif(F.element_at(F.when(F.size(found) > 0, found), -1), F.lit(""))


def pin(content: Column | str) -> Column:
    """Conditions by which a package manager can prefer this repository, null if it states none."""
    conditions = F.array_distinct(F.array_compact(F.array(
        *(F.concat(F.lit(f"{letter}="), field(content, name)) for name, letter in PIN_FIELDS.items()))))
    return F.when(F.size(conditions) > 0, F.array_join(conditions, ","))


def checksums(content: Column | str) -> Column:
    """Algorithm, hash, size and name of every file listed, without lines that are cut or no checksums."""
    section = rf"(?im)^({'|'.join(HASH_DIGITS)}):[ \t]*\r?\n((?:[ \t]+[^\n]*(?:\n|\z))*)"
    part = lambda n: F.regexp_extract_all(content, F.lit(section), F.lit(n))
    digits = F.create_map(*(F.lit(x) for pair in HASH_DIGITS.items() for x in pair))

    def listed(name: Column, body: Column) -> Column:
        of = lambda line, n: F.regexp_extract(line, r"^[ \t]+([0-9a-fA-F]+)[ \t]+([0-9]+)[ \t]+([^\r]*[^\r \t])[ \t]*\r?\z", n)
        rows = F.transform(F.split(body, "\n"), lambda line: F.struct(
            F.lower(name).alias("algorithm"), F.lower(of(line, 1)).alias("hash"), of(line, 2).try_cast("bigint").alias("size"),
            of(line, 3).alias("name")))
        return F.filter(rows, lambda x: F.length(x["hash"]) == F.element_at(digits, x["algorithm"]))

    return F.flatten(F.zip_with(part(1), part(2), listed))


def package_index(files: DataFrame) -> DataFrame:
    """One row per checksum in ``files`` (path, content): path, pin, is_cut, algorithm, hash, size and name.

    ``pin`` is the same for all rows of a file.  ``is_cut`` tells that a file does not end with a
    line end, so its last name may be incomplete.  A file without checksums, such as an error page,
    has one row where they are null.
    """
    read = files.select("path", pin("content").alias("pin"), (~F.endswith("content", F.lit("\n"))).alias("is_cut"),
                        checksums("content").alias("listed"))
    return read.select("path", "pin", "is_cut", F.inline_outer("listed"))


def run_package_index(spark: SparkSession, base: str) -> DataFrame:
    return package_index(Fleet(spark, base).release_files)
