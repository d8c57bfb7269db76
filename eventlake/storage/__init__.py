"""Shared file system access for small metadata files and scratch directories."""
