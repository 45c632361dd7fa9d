"""Make the shared fixtures visible to every test module."""

from fixtures import data_root, duck, scratch_dir, sf_dir, spark

__all__ = ["data_root", "duck", "scratch_dir", "sf_dir", "spark"]
