"""Transform raw upload lines into validated rows at the fact table grain."""
