"""Build options and the fixed names the build writes."""

from __future__ import annotations

import dataclasses

DEFAULT_SEED = 42

# Error codes carried by rejected rows, one per stage that can fail.
READ_ERROR = "IMAGE_READ_EXCEPTION"
RESIZE_ERROR = "IMAGE_RESIZE_EXCEPTION"
ENCODE_ERROR = "IMAGE_ENCODE_EXCEPTION"
NOT_VALID_ERROR = "IMAGE_NOT_VALID_EXCEPTION"

# Resize modes: the exact string "center-crop" selects the centre crop; any other string letterboxes.
CENTER_CROP = "center-crop"
LETTERBOX = "letterbox"

SPLITS = ("train", "valid", "test")

COMPRESSION_EXTENSIONS = {"gzip": ".gz", "bzip2": ".bz2", "zstd": ".zst", "deflate": ".deflate"}


@dataclasses.dataclass(frozen=True)
class BuildConfig:
    """Options of one dataset build.

    ``train_shards`` is also the shard count of a single-mode build. A shard count of 0 cuts the split
    into archives of about ``shard_bytes`` (before any compression), whatever the data's size or the
    cluster's. Without a table of stored files, the build reads each manifest path below ``base_dir``. Files
    that exist but cannot be read then reject their rows; if they are more than the share
    ``max_unreadable``, the build fails instead.
    """

    output_dir: str
    limit: int = 0
    test_proportion: float = 0.1
    valid_proportion: float = 0.1
    train_shards: int = 0
    valid_shards: int = 0
    test_shards: int = 0
    shard_bytes: int = 1 << 30
    image_size: int = 224
    resize_mode: str = "black"
    single_dataset: bool = False
    seed: int = DEFAULT_SEED
    split_key: str = "path"
    compression: str | None = None
    suffix: str = ".tar"
    overwrite: bool = True
    base_dir: str | None = None
    max_unreadable: float = 0.1

    def validate(self) -> None:
        if not self.output_dir:
            raise ValueError("output_dir is required")
        for name in ("test_proportion", "valid_proportion", "max_unreadable"):
            value = getattr(self, name)
            if not 0.0 <= value <= 1.0:
                raise ValueError(f"{name} must lie in [0, 1], got {value}")
        if self.test_proportion + self.valid_proportion > 1.0:
            raise ValueError("test_proportion + valid_proportion must not exceed 1")
        for name in ("train_shards", "valid_shards", "test_shards"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must be >= 0")
        if self.shard_bytes <= 0:
            raise ValueError("shard_bytes must be positive")
        if self.image_size <= 0:
            raise ValueError("image_size must be positive")
        if self.compression is not None and self.compression not in COMPRESSION_EXTENSIONS:
            raise ValueError(f"compression must be one of {sorted(COMPRESSION_EXTENSIONS)} or None")
        if not self.suffix:
            raise ValueError("suffix must not be empty")

    @property
    def mode_applied(self) -> str:
        return CENTER_CROP if self.resize_mode == CENTER_CROP else LETTERBOX
