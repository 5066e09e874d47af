"""Models and jobs of the supply-chain warehouse built on the operators."""
