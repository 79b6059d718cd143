"""Batch jobs that maintain a warehouse. Each can be interrupted at any point and safely rerun."""
