"""Folders, scratch space and file-based tables on storage shared by all executors."""
