import pytest
from pyspark.sql.functions import col

from edgetally.functions.platforms import platform_family, render_platform
from edgetally.operators.enrich import with_platform
from tests.support import make_df, collect_rows

# Compatibility cases: text, cpu, os and version ("-" means null). Not all are sent by real clients.
KNOWN_PLATFORMS = """
amd64-freebsd6 amd64 freebsd 6
java - java -
jruby - java -
universal-dotnet universal dotnet -
universal-dotnet2.0 universal dotnet 2.0
universal-dotnet4.0 universal dotnet 4.0
powerpc-aix5.3.0.0 powerpc aix 5
powerpc-darwin7 powerpc darwin 7
powerpc-darwin8 powerpc darwin 8
powerpc-linux powerpc linux -
powerpc64-linux powerpc64 linux -
sparc-solaris2.10 sparc solaris 2.10
sparc-solaris2.8 sparc solaris 2.8
sparc-solaris2.9 sparc solaris 2.9
universal-darwin8 universal darwin 8
universal-darwin9 universal darwin 9
universal-macruby universal macruby -
i386-cygwin x86 cygwin -
i686-darwin x86 darwin -
i686-darwin8.4.1 x86 darwin 8
i386-freebsd4.11 x86 freebsd 4
i386-freebsd5 x86 freebsd 5
i386-freebsd6 x86 freebsd 6
i386-freebsd7 x86 freebsd 7
i386-freebsd x86 freebsd -
universal-freebsd universal freebsd -
i386-java1.5 x86 java 1.5
x86-java1.6 x86 java 1.6
i386-java1.6 x86 java 1.6
i686-linux x86 linux -
i586-linux x86 linux -
i486-linux x86 linux -
i386-linux x86 linux -
i586-linux-gnu x86 linux gnu
i386-linux-gnu x86 linux gnu
i386-mingw32 x86 mingw32 -
x64-mingw-ucrt x64 mingw ucrt
i386-mswin32 x86 mswin32 -
i386-mswin32_80 x86 mswin32 80
i386-mswin32-80 x86 mswin32 80
x86-mswin32 x86 mswin32 -
x86-mswin32_60 x86 mswin32 60
x86-mswin32-60 x86 mswin32 60
i386-netbsdelf x86 netbsdelf -
i386-openbsd4.0 x86 openbsd 4.0
i386-solaris2.10 x86 solaris 2.10
i386-solaris2.8 x86 solaris 2.8
mswin32 x86 mswin32 -
x86_64-linux x86_64 linux -
x86_64-linux-gnu x86_64 linux gnu
x86_64-linux-musl x86_64 linux musl
x86_64-linux-uclibc x86_64 linux uclibc
arm-linux-eabi arm linux eabi
arm-linux-gnueabi arm linux gnueabi
arm-linux-musleabi arm linux musleabi
arm-linux-uclibceabi arm linux uclibceabi
x86_64-openbsd3.9 x86_64 openbsd 3.9
x86_64-openbsd4.0 x86_64 openbsd 4.0
x86_64-openbsd x86_64 openbsd -
wasm32-wasi wasm32 wasi -
wasm32-wasip1 wasm32 wasi -
wasm32-wasip2 wasm32 wasi -
darwin-java-java darwin java -
linux-linux-linux linux linux linux
linux-linux-linux1.0 linux linux linux1
x86x86-1x86x86x86x861linuxx86x86 x86x86 linux x86x86
freebsd0 - freebsd 0
darwin0 - darwin 0
darwin0--- - darwin 0
x86-linux-x8611.0l x86 linux x8611
0-x86linuxx86--- 0 linux x86
"""


@pytest.fixture(scope="module")
def known():
    entries = (line.split() for line in KNOWN_PLATFORMS.strip().splitlines())
    return {
        text: tuple(None if part == "-" else part for part in parts)
        for text, *parts in entries
    }


def normalise_platforms(spark, raw_platforms):
    return with_platform(
        make_df(spark, "text string", [(text,) for text in raw_platforms]), "text"
    )


def collect_by_text(df, prefix=""):
    columns = (prefix + name for name in ("cpu", "os", "os_version"))
    return {text: tuple(parts) for text, *parts in collect_rows(df, "text", *columns)}


def test_known_platforms(spark, known):
    assert collect_by_text(normalise_platforms(spark, known)) == known


def test_rendered_platforms_round_trip(spark, known):
    rendered_name = render_platform(col("cpu"), col("os"), col("os_version"))
    reparsed_df = with_platform(
        normalise_platforms(spark, known).withColumn("name", rendered_name),
        "name",
        "again_",
    )
    assert collect_by_text(reparsed_df, "again_") == known


def test_platform_edge_cases(spark):
    all_null = (None, None, None)
    long_version = "1" + ".1" * 50_000
    expected = {
        None: all_null,
        "": all_null,
        "---": all_null,
        "-linux": all_null,
        "x86_64-pc-linux-gnu": ("x86_64", "unknown", None),
        "x86_64-apple-darwin23": ("x86_64", "darwin", "23"),
        "arm-anything-1.2": ("arm", "anything", "1.2"),
        "arm--7": ("arm", "", "7"),
        "arm-linux-gnu-7": ("arm", "linux", None),
        "i686linux": (None, "unknown", None),
        "mswin64": (None, "mswin64", None),
        "arm-dalvik9": ("arm", "dalvik", "9"),
        "arm-dalvik9\n": ("arm", "unknown", None),
        "arm-linux_darwin": ("arm", "darwin", None),
        "arm-Linux": ("arm", "unknown", None),
        "i٣86-linux-müsl": ("x86", "linux", "müsl"),
        "a\nb-\nlinux": ("a\nb", "linux", None),
        f"java{long_version}": (None, "java", long_version),
    }
    assert collect_by_text(normalise_platforms(spark, expected)) == expected


def test_platform_family_uses_first_matching_rule(spark):
    expected = {
        "linux-darwin": "darwin",
        "kfreebsd-linux": "linux",
        "x64-mingw32": "windows",
        "mswin64": "windows",
        "openbsd6": "bsd",
        "solaris2.11": None,
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_rows(df, "text", platform_family(col("text")).alias("family")))
        == expected
    )
