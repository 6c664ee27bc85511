"""Inputs and outputs: table folders, phone-backup XML, CSV exports and pushed payloads."""
