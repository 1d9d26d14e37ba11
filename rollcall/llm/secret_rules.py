"""Regex rules for secret detection."""

from dataclasses import astuple, dataclass
from hashlib import sha256


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    A match is dropped if its ``value_group`` has fewer than ``min_length`` characters. The pattern
    must not match an empty string. ``hint`` is an optional literal that every match must contain,
    used as a cheap prefilter to skip texts without it.
    """

    kind: str
    pattern: str
    hint: str = ""
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Credential assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known key and token formats, and credentials in headers and URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[\s\\rn]+(?:Proc-Type|DEK-Info):\x20?[\w,-]+){0,2}[A-Za-z0-9+/=\s\\]+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        hint="PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", hint=".eyJ"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}", hint="_"),
    SecretRule("slack", r"\bxox[abprs]-[0-9]{8,}-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*", hint="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@\w)", hint="://"),
)

RULES = BASE_RULES + FORMAT_RULES
