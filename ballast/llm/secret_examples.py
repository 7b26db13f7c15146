"""Training data for the secret tagger: synthetic secrets and hard negatives inserted into real text.

All values are randomly generated. None is a real credential.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

HEX = digits + "abcdef"
BASE62 = digits + ascii_letters

# Published access token formats, as (prefix, alphabet, min length, max length).
TOKEN_FORMATS = (
    ("AKIA", ascii_uppercase + digits, 16, 16),
    ("ghp_", BASE62, 36, 36),
    ("glpat-", BASE62, 20, 20),
    ("npm_", BASE62, 36, 36),
    ("sk_live_", BASE62, 24, 32),
    ("sk-", BASE62, 32, 48),
    ("xoxb-", BASE62, 24, 48),
    ("AIza", BASE62 + "-_", 35, 35),
    ("", BASE62, 24, 64),
    ("", BASE62 + "+/", 40, 64),
)
SECRET_NAMES = """password passwd pwd pass passphrase secret token api_key apikey credential
    client_secret access_token auth_token db_password secret_key private_key x-api-key""".split()
NON_SECRET_NAMES = (
    """id user name host path url version color commit checksum sha256 md5 etag uuid
    order_id request_id build mode title level region timeout""".split()
)
PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "false",
    "${SECRET}",
    "<your token>",
    "********",
    "os.getenv(name)",
)
ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{} = '|'",
    '{}="|"',
    "{}: |",
    '"{}": "|",',
    "--{}=|",
)

# A list of (text, is_secret) spans.
LabelledSpans = list[tuple[str, bool]]


class _SnippetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def draw(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.random.choices(
                alphabet, k=self.random.randint(min_length, max_length or min_length)
            )
        )

    def word(self) -> str:
        return self.draw(ascii_lowercase, 3, 9)

    def token(self) -> str:
        if self.random.random() < 0.1:
            return ".".join(
                segment_prefix + self.draw(BASE62 + "-_", 20, 60)
                for segment_prefix in ("eyJ", "eyJ", "")
            )
        prefix, *body_spec = self.random.choice(TOKEN_FORMATS)
        return prefix + self.draw(*body_spec)

    def password(self) -> str:
        human_password = (
            self.word().title() + self.draw("!#$%*_-", 0, 1) + self.draw(digits, 1, 4)
        )
        random_passwords = self.draw(BASE62, 8, 20), self.draw(HEX, 12, 64)
        return self.random.choice(
            [human_password, self.word() + self.draw(digits, 2, 4), *random_passwords]
        )

    def harmless(self) -> str:
        word = self.word
        number = lambda max_digits: self.draw(digits, 1, max_digits)
        local_part = word() + self.draw("._", 0, 1) + word() + self.draw(digits, 0, 4)
        return self.random.choice(
            [
                "-".join(self.draw(HEX, length) for length in (8, 4, 4, 4, 12)),
                f"{local_part}@{word()}.example",
                f"https://{word()}.example/{word()}/{word()}-{word()}-{number(6)}?page={number(2)}",
                f"/{word()}/{word()}_{word()}/{word()}{number(2)}.txt",
                ".".join(number(3) for _ in range(self.random.randint(2, 4))),
                f"+{number(2)}-"
                + "-".join(self.draw(digits, length) for length in (3, 3, 4)),
                f"20{number(2)}-0{number(1)}-1{number(1)}T1{number(1)}:30:00Z",
                word()
                + "".join(word().title() for _ in range(self.random.randint(1, 4))),
                f"{word()}_{word()}_{word()}".upper(),
                f"{self.draw(ascii_uppercase, 2, 4)}{self.draw('-', 0, 1)}{number(18)}",
                self.draw(
                    self.random.choice([ascii_lowercase, ascii_uppercase]), 3, 30
                ),
                self.draw(HEX, 6, 8),
                number(16),
                word(),
            ]
        )

    def assigned(self, names: list[str], value: str, is_secret: bool) -> LabelledSpans:
        apply_case = self.random.choice([str.lower, str.lower, str.upper, str.title])
        name = apply_case(self.random.choice(names))
        prefix, suffix = (
            self.random.choice(ASSIGNMENT_TEMPLATES).format(name).split("|")
        )
        return [(prefix, False), (value, is_secret), (suffix, False)]

    def address(self) -> LabelledSpans:
        scheme, user, host = (self.word() for _ in range(3))
        return [
            (f"{scheme}://{user}:", False),
            (self.password(), True),
            (f"@{host}.test", False),
        ]

    def key_file(self) -> LabelledSpans:
        lines = [self.draw(BASE62 + "+/", 64) for _ in range(self.random.randint(1, 3))]
        body = [span for line in lines for span in ((line, True), ("\n", False))]
        pem_label = self.random.choice(["", "RSA ", "EC "]) + "PRIVATE KEY-----"
        return [
            (f"-----BEGIN {pem_label}\n", False),
            *body,
            (f"-----END {pem_label}", False),
        ]

    def snippet(self) -> LabelledSpans:
        choice, word = self.random.choice, self.word
        factory_weights = {
            lambda: self.assigned(SECRET_NAMES, self.password(), True): 8,
            lambda: self.assigned([*SECRET_NAMES, word()], self.token(), True): 4,
            lambda: [(self.token(), True)]: 5,
            lambda: [("Authorization: Bearer ", False), (self.token(), True)]: 1,
            self.address: 2,
            self.key_file: 1,
            lambda: self.assigned(
                [*NON_SECRET_NAMES, word(), word()], self.harmless(), False
            ): 8,
            lambda: self.assigned(SECRET_NAMES, choice(PLACEHOLDERS), False): 2,
            lambda: [
                (
                    f"{choice(['commit ', 'sha256:', 'md5 = '])}{self.draw(HEX, 7, 64)}",
                    False,
                )
            ]: 1,
            lambda: [
                (f"{choice([*SECRET_NAMES, 'private key', 'key'])} {word()}", False)
            ]: 3,
            lambda: [(self.harmless(), False)]: 10,
        }
        return self.random.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()


def generate_labelled_file(seed: int, text: str) -> LabelledSpans:
    """Generate a small labelled file by inserting random snippets between the words of `text`.

    For every third seed, the file contains only snippets.
    """
    generator = _SnippetGenerator(seed)
    words = text.split() if seed % 3 else []
    span_groups = [[(word, False)] for word in words]
    for _ in range(generator.random.randint(1, 2 if words else 5)):
        punctuation = generator.random.choice(["", "", "", ",", "."]) if words else ""
        span_groups.insert(
            generator.random.randint(0, len(span_groups)),
            [*generator.snippet(), (punctuation, False)],
        )
    return [
        span
        for group in span_groups
        for span in (*group, (" " if words else "\n", False))
    ]
