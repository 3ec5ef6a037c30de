"""Allocator tuning that lets Python workers reuse freed memory."""

import ctypes
import platform

import pyarrow as pa

# Parameter constants for glibc's mallopt.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3

MAX_RETAINED_BYTES = 96 << 20
MAX_RETAINED_ARRAY_BYTES = 32 << 20


def reuse_freed_memory() -> None:
    """Retain up to ``MAX_RETAINED_BYTES`` of freed memory in this worker for NumPy and Arrow.

    By default, each large array is allocated with mmap and returned to the OS when freed. A kernel
    allocates hundreds per batch and can spend more time on page faults than on computation.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_TRIM_THRESHOLD, MAX_RETAINED_BYTES)
        mallopt(_M_MMAP_THRESHOLD, MAX_RETAINED_ARRAY_BYTES)
        pa.set_memory_pool(pa.system_memory_pool())
