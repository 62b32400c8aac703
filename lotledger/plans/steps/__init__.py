"""Steps that run a single operator over a full landed table.

Jobs chain many operators. Each step exposes the output of one, which helps trace an incorrect
value to the step that produced it and serves as a usage example for that operator.
"""
