"""Column expressions: text canonical form, labels and logits."""
