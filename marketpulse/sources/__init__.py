"""Readers and writers of warehouse tables, reports and exports."""
