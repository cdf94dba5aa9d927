"""Rule-based and LLM-based classification, root cause analysis and remediation of failed checks."""
