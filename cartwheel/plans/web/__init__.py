"""Reports on the web shop's nested session export."""
