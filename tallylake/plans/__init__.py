"""Scheduled jobs that run against a lake. Each can be interrupted at any point and safely rerun."""
