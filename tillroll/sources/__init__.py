"""Readers and writers: files, the object store, warehouse tables, topics."""
