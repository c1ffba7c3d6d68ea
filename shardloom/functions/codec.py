"""JVM-side image functions for Spark SQL.

The pixel work (header parsing, decoding, resampling, JPEG encoding) runs inside the executors'
JVMs through three Java UDFs built on the JDK's ``javax.imageio`` codecs, so image bytes never
cross into Python workers:

``image_header(content)``
    ``struct<width int, height int, channels int>`` read from the file header only.
``image_render(content, sx, sy, sw, sh, canvas_w, canvas_h, dx, dy, dw, dh, smooth, background)``
    ``struct<jpeg binary, src_width int, src_height int, error string>``: draws the source box
    into the destination box of a ``canvas_w x canvas_h`` RGB canvas filled with ``background``
    (``0xRRGGBB``) and encodes it as a JPEG.
``image_inspect(content, probes)``
    ``struct<valid boolean, width int, height int, bands int, error string, pixels array<int>>``
    after a full decode; ``probes`` is ``"x,y;x,y"``.

The classes ship as Java source. ``register_codec`` uses them directly when the jar is already on
the classpath (``spark-submit --jars``); otherwise it compiles the source with ``javac`` against
the class path of the running JVM (once per source version and driver machine) and adds the jar to
the session, which hands it to every executor. ``ensure_codec`` does so on the first use of an image
function, so sessions that never touch a pixel need no compiler.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import types as T

JAVA_SOURCE = Path(__file__).with_name("java") / "ImageCodec.java"
JAVA_PACKAGE = "shardloom.codec"
JAR_CONF = "spark.shardloom.codec.jar"

HEADER_TYPE = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
    ]
)
RENDER_TYPE = T.StructType(
    [
        T.StructField("jpeg", T.BinaryType()),
        T.StructField("src_width", T.IntegerType()),
        T.StructField("src_height", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
INSPECT_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("bands", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]
)

FUNCTIONS = {
    "image_header": ("ImageCodec$Header", HEADER_TYPE),
    "image_render": ("ImageCodec$Render", RENDER_TYPE),
    "image_inspect": ("ImageCodec$Inspect", INSPECT_TYPE),
}

_lock = threading.Lock()
_built_jar: str | None = None

# Classes the source is compiled against; the jars that hold them make up the class path.
_COMPILED_AGAINST = ("org.apache.spark.sql.Row", "org.apache.spark.sql.api.java.UDF1", "scala.collection.Seq")


def jvm_class_path(spark: SparkSession) -> str:
    """The running JVM's class path, led by the jars its Spark classes were really loaded from."""
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    entries = []
    for name in _COMPILED_AGAINST:
        source = jvm.java.lang.Class.forName(name, False, loader).getProtectionDomain().getCodeSource()
        if source is not None:
            entries.append(jvm.java.io.File(source.getLocation().toURI()).getPath())
    entries += jvm.java.lang.System.getProperty("java.class.path").split(os.pathsep)
    return os.pathsep.join(dict.fromkeys(e for e in entries if e))


def build_jar(spark: SparkSession, target: str | None = None) -> str:
    """Compiles the codec into a jar and returns its path.

    Without ``target`` the jar is kept in the driver's temporary directory under the hash of the
    Java source, so later sessions on the same machine reuse it; a jar is only ever renamed into
    place complete.
    """
    global _built_jar
    source = JAVA_SOURCE.read_bytes()
    digest = hashlib.sha256(source).hexdigest()[:16]
    cached = os.path.join(tempfile.gettempdir(), f"shardloom-codec-{digest}.jar")
    if target is None:
        if _built_jar and os.path.exists(_built_jar):
            return _built_jar
        if os.path.exists(cached):
            _built_jar = cached
            return cached
    with tempfile.TemporaryDirectory(prefix=f"shardloom-codec-{digest}-") as work:
        return _compile(jvm_class_path(spark), work, target or cached, keep=target is None)


def _compile(class_path: str, work: str, final: str, keep: bool) -> str:
    global _built_jar
    classes = os.path.join(work, "classes")
    os.makedirs(classes)
    command = ["javac", "-nowarn", "-encoding", "UTF-8", "-cp", class_path, "-d", classes, str(JAVA_SOURCE)]
    compiled = subprocess.run(command, capture_output=True, text=True)
    if compiled.returncode:
        raise RuntimeError(f"javac could not compile {JAVA_SOURCE.name}:\n{compiled.stderr.strip()[:4000]}")
    staged = os.path.join(work, "codec.jar")
    with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as jar:
        jar.writestr("META-INF/MANIFEST.MF", "Manifest-Version: 1.0\n")
        for root, _, files in os.walk(classes):
            for name in files:
                full = os.path.join(root, name)
                jar.write(full, os.path.relpath(full, classes))
    # Renamed into place complete, also when the target lies on another file system.
    partial = f"{final}.{os.getpid()}.tmp"
    shutil.copyfile(staged, partial)
    os.replace(partial, final)
    if keep:
        _built_jar = final
    return final


def _class_loadable(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        jvm.java.lang.Class.forName(f"{JAVA_PACKAGE}.ImageCodec$Header", False, loader)
        return True
    except Exception:
        return False


def register_codec(spark: SparkSession) -> None:
    """Makes ``image_header``, ``image_render`` and ``image_inspect`` callable in this session."""
    with _lock:
        if all(spark.catalog.functionExists(name) for name in FUNCTIONS):
            return
        if not _class_loadable(spark):
            jar = spark.conf.get(JAR_CONF, None) or build_jar(spark)
            spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, return_type) in FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"{JAVA_PACKAGE}.{cls}", return_type)


def ensure_codec() -> None:
    """Registers the image functions in the active session, on their first use."""
    register_codec(SparkSession.active())


if __name__ == "__main__":
    import sys

    session = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    print(build_jar(session, sys.argv[1] if len(sys.argv) > 1 else None))
