"""Jobs that build and maintain the raw (bronze), clean (silver) and gold layers."""
